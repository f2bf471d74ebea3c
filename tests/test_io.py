"""Sources and sinks: message decoding, encoding, batches, CSV and JSON-lines round trips."""

import datetime as dt
import decimal
import json
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, spark_rows
from tillwright import schemas
from tillwright.plans import io as P
from tillwright.sources import batches, files


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (P.flatten_scan_batches, batches.FLATTEN_BATCHES_SQL),
    (P.register_lake_tables, P.REGISTER_LAKE_TABLES_SQL),
])
def test_job_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same_rows(job(spark, root), root, sql)


def test_publish_holds_one_message_per_scan(spark):
    root = data_root("sf0.01")
    got = P.publish_scan_messages(spark, root)
    enc = P.encode_scan_records(spark, root)
    assert got.count() == enc.count() == got.select("key").distinct().count()
    assert got.join(enc, (got.key == enc.scan_id) & (got.value == enc.value), "left_anti").count() == 0


def test_csv_round_trip_of_awkward_stores(spark, scratch):
    # Made-up store rows with commas, quotes, trailing spaces, empty text and NULLs.
    rows = [(1, 'Unit 4, "Mall" ', "Saint Paul", "MN", "00501", -93.1, 44.9, "CST (GMT-06)", "America/Chicago"),
            (2, "", None, "NY", "10001-0001", None, 40.7, None, "america/new_york"),
            (3, "Line\nbreak", "Zürich", "ZZ", None, 1.0, 2.0, "EST (GMT-05)", "Europe/Paris")]
    df = spark.createDataFrame(rows, schemas.STORES)
    files.write_csv(df, os.path.join(scratch, "stores"))
    back, rejects = files.load_csv(spark, os.path.join(scratch, "stores"), schemas.STORES)
    assert rejects.count() == 0
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_stores_matches_table(spark):
    root = data_root("odd")
    assert_same_rows(P.export_stores_csv(spark, root), root, "SELECT * FROM stores")


def test_csv_rejects_are_reported(spark, scratch):
    path = os.path.join(scratch, "cats")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write('category_code,category_name,category_description,ytd_sales,avg_price,frequency\n')
        fh.write('20100,"Bread, Bakery",x,5,1.25,0.5\n')
        fh.write('oops,Bad row,x,5,1.25,0.5\n')
    good, bad = files.load_csv(spark, path, schemas.ITEM_CATEGORIES, renames={"frequency": "_frequency"})
    assert [r.category_name for r in good.collect()] == ["Bread, Bakery"]
    assert "category_code" in bad.first().reject_reason


def test_ndjson_round_trip_and_file_cap(spark, scratch):
    root = data_root("sf0.01")
    trx = spark.read.parquet(os.path.join(root, "inventory_trx.parquet"))
    out = os.path.join(scratch, "ledger")
    assert files.write_ndjson(trx, out, max_rows=1000)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    for name in parts:
        with open(os.path.join(out, name)) as fh:
            assert sum(1 for _ in fh) <= 1000
    back = files.read_ndjson(spark, out, schemas.INVENTORY_TRX)
    assert sorted(spark_rows(back)) == sorted(spark_rows(trx))
    empty_out = os.path.join(scratch, "empty")
    assert not files.write_ndjson(trx.limit(0), empty_out)
    assert not os.path.exists(empty_out)
    first = json.loads(open(os.path.join(out, parts[0])).readline())
    assert len(first["trx_timestamp"]) == 26 and "is_deleted" in first


def test_write_ledger_job(spark):
    root = data_root("odd")
    assert_same_rows(P.write_ledger_ndjson(spark, root), root, "SELECT * FROM inventory_trx")
