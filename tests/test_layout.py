"""Clustered scan files: their order, their number for each store, and what a lookup has to read."""

import glob

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, spark_rows
from tillwright.plans import layout
from tillwright.plans.tables import current_version
from tillwright.sources.lake import read_table


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_of_one_file(spark, sf):
    assert_same_rows(layout.cluster_scans_table(spark, data_root(sf)), data_root(sf), layout.STORE_FILES_SQL)


def test_files_follow_store_and_time(spark, scratch):
    scans = read_table(spark, data_root("sf0.01"), "pos_scans")
    stored = layout.cluster_scans(scans.repartition(40), scratch, rows_per_file=1000)
    files = sorted(glob.glob(f"{scratch}/v=*/part-*.parquet"))
    assert 10 <= len(files) <= scans.count() // 1000 + 1
    key = lambda row: (row["store_id"] is not None, row["store_id"] or 0, row["scan_datetime"] is not None, row["scan_datetime"] or "")
    rows = [key(row) for file in files for row in pq.read_table(file, columns=["store_id", "scan_datetime"]).to_pylist()]
    assert rows == sorted(rows)
    assert sorted(spark_rows(stored), key=str) == sorted(spark_rows(scans), key=str)
    report = {row["store_id"]: row["files"] for row in layout.store_files(stored).collect()}
    busiest = max(report, key=report.get)
    assert report[busiest] > 1 and sorted(report.values())[len(report) // 2] == 1  # most stores lie in one file


def test_second_run_clusters_the_stored_version(spark, scratch):
    first, second = (spark_rows(layout.cluster_scans_table(spark, data_root("odd"), scratch)) for _ in range(2))
    assert sorted(first, key=str) == sorted(second, key=str)
    assert current_version(spark, f"{scratch}/bronze/pos_scans") == 2
