"""Jobs that build on what the warehouse already stores, and ids over many rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tillwright import schemas
from tillwright.functions.ids import consecutive_ids
from tillwright.functions.scan_time import local_time
from tillwright.operators import segmented
from tillwright.plans import inventory, offers, reports
from tillwright.plans.tables import read_current, table_in


def test_ids_have_no_gaps_over_many_ranges(spark):
    n = 400_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.lit("x" * 20).alias("text"), F.col("id") % 7)
    ids = consecutive_ids(rows, ["key"], 1, "number", partitions=16)
    assert ids.agg(F.min("number"), F.max("number"), F.count_distinct("number")).first() == (1, n, n)


def test_seconds_and_line_ends_are_strict(spark):
    texts = ["2026-11-02 10:00:59", "2026-11-02 10:00:60", "2026-11-02 10:00:00\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(local_time("t").isNotNull()).collect()
    assert [r[0] for r in found] == [True, False, False]


def test_pivot_keeps_all_sales(spark):
    root = data_root("sf0.01")
    pivot = reports.region_category_pivot(spark, root)
    total = sum(x or 0 for row in pivot.drop("category_name").collect() for x in row)
    assert total == reports.monthly_sales(spark, root).agg(F.sum("net_sales")).first()[0]


def test_inventory_jobs_keep_each_others_rows(spark, scratch):
    root = data_root("sf0.001")
    ledger = lambda: read_current(spark, table_in(scratch, "inventory", "inventory_trx"), schemas.INVENTORY_TRX)
    marked = inventory.tombstone_transfers(spark, root, warehouse=scratch).count()
    after_marks = ledger().count()
    inventory.reorder_requests(spark, root, warehouse=scratch)
    ordered = ledger()
    assert ordered.count() > after_marks and marked > 0
    requests = read_current(spark, table_in(scratch, "inventory", "restock_requests"), schemas.RESTOCK_REQUESTS)
    new = requests.where("due_at IS NULL AND requested_at = '2026-11-01 00:00:00'")
    assert new.count() == new.select("request_id").distinct().count()
    inventory.fulfil_restocks(spark, root, warehouse=scratch)
    assert ordered.exceptAll(ledger()).isEmpty()


def test_older_count_never_replaces_newer(spark, scratch):
    def counted(day: int, stock: int) -> str:
        rows = [(1, 2, stock, 0, dt.datetime(2026, 11, day))]
        path = f"{scratch}/day{day}"
        spark.createDataFrame(rows, schemas.INVENTORY_COUNTS).write.parquet(f"{path}/inventory_counts.parquet")
        return path

    for folder in (counted(2, 20), counted(1, 10)):
        stored = inventory.current_counts_snapshot(spark, folder, warehouse=scratch)
    assert [r.qty_in_stock for r in stored.collect()] == [20]


def test_offers_build_on_stored_ones(spark, scratch):
    root = data_root("sf0.001")
    seeded = offers.seed_promotions(spark, root, warehouse=scratch).count()
    assert offers.promotion_conversions(spark, root, warehouse=scratch).count() == seeded


def test_hot_key_settles_in_few_passes(spark, monkeypatch):
    """One store and item with scans over many segments; stock returns to one unit at each sale."""
    start = dt.datetime(2026, 11, 1)
    rows = [(1, 2, f"s{k:05d}", 3, 1, "none", 5, 0, start + dt.timedelta(seconds=k)) for k in range(4000)]
    scans = spark.createDataFrame(rows, "store_id long, item_id long, scan_id string, unit_qty int, repl_qty int, "
                                        "restock string, open_stock int, open_on_order int, arrival_ts timestamp")
    folds = []
    real = segmented.inv.fold_segments
    monkeypatch.setattr(segmented.inv, "fold_segments", lambda *a: folds.append(1) or real(*a))
    few = segmented.replay_segmented(scans, segments=4)
    passes, many = len(folds), segmented.replay_segmented(scans, segments=16)
    assert len(folds) - passes <= passes + 1
    columns = ["seq", "step", "scan_id", "unit_qty", "qty_in_stock"]
    assert few.select(columns).exceptAll(many.select(columns)).isEmpty() and few.count() == many.count()
