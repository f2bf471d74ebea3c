"""Smaller operators: pivot, projection, ids, record encoding, row appends, replenishment, stream source."""

import datetime as dt
import decimal
import json
import os

from tests.conftest import data_root
from tests.oracle import assert_same_rows
from tillwright import schemas
from tillwright.functions.ids import assign_ids
from tillwright.operators import reports
from tillwright.plans import replenishment
from tillwright.plans import reports as P


def test_region_pivot_matches_sql(spark):
    root = data_root("sf0.01")
    assert_same_rows(P.region_category_pivot(spark, root), root, reports.SALES_PIVOT_SQL)


def test_project_and_ids(spark):
    df = spark.createDataFrame([(1, "PST (GMT-08)"), (2, None)], "store_id bigint, timezone string")
    out = reports.project_columns(df, {"store_id": "store_id", "timezone": "region"})
    assert out.columns == ["store_id", "region"]
    a = [r.id for r in assign_ids(df, ["store_id"]).orderBy("store_id").collect()]
    b = [r.id for r in assign_ids(df.repartition(3), ["store_id"]).orderBy("store_id").collect()]
    assert a == b and len(set(a)) == 2


def test_replenishment_writes_side_tables(spark, scratch):
    t0 = dt.datetime(2026, 10, 31, 20, 0)
    counts = spark.createDataFrame([(1, 10, 1, 0, t0), (1, 11, 9, 4, t0)], schemas.INVENTORY_COUNTS)
    items = spark.createDataFrame([(10, 20100, decimal.Decimal("1.00"), "u10", 4, 1),
                                   (11, 20100, decimal.Decimal("1.00"), "u11", 4, 1)], schemas.ITEM_MASTER)
    requests = spark.createDataFrame([(1, 1, 11, 4, t0, t0 + dt.timedelta(hours=1))], schemas.RESTOCK_REQUESTS)
    ledger = spark.createDataFrame([], schemas.INVENTORY_TRX)
    new = replenishment.raise_requests(spark, counts, items, requests, ledger, scratch, "2026-11-01 00:00:00")
    assert [(r.item_id, r.request_qty, r.new_qty_on_order) for r in new.collect()] == [(10, 4, 4)]
    reqs = replenishment.read_table_version(spark, scratch, "restock_requests")
    assert sorted(r.request_id for r in reqs.collect()) == [1, 2]
    orders = replenishment.read_table_version(spark, scratch, "inventory_trx").collect()
    assert [(o.trx_type, o.item_id, o.unit_qty) for o in orders] == [("Order", 10, 4)]
    counts2 = replenishment.read_table_version(spark, scratch, "inventory_counts")
    got = replenishment.deliver_requests(spark, requests, counts2, ledger, scratch + "/d",
                                         "2026-11-01 00:00:00", "2026-11-01 00:00:00")
    assert [(r.item_id, r.restocked, r.qty_in_stock, r.qty_on_order) for r in got.collect()] == [(11, 4, 13, 0)]
    left = replenishment.read_table_version(spark, scratch + "/d", "restock_requests")
    assert left.count() == 0


def test_transform_chain_on_a_stream(spark, scratch):
    from tillwright.functions.transforms import apply_transforms
    from tillwright.plans.maintenance import RUN_AS_OF, TRANSFORM_STEPS
    import shutil
    root = data_root("odd")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    shutil.copyfile(os.path.join(root, "pos_scans.parquet"), os.path.join(landing, "scans.parquet"))
    stream = spark.readStream.schema(schemas.POS_SCANS).parquet(landing)
    out = apply_transforms(stream.select("scan_id", "item_upc"), TRANSFORM_STEPS, as_of=RUN_AS_OF)
    q = (out.writeStream.format("memory").queryName("transformed_scans")
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("transformed_scans")
    batch = apply_transforms(spark.read.parquet(os.path.join(root, "pos_scans.parquet")).select("scan_id", "item_upc"),
                             TRANSFORM_STEPS, as_of=RUN_AS_OF)
    def key(r):
        return tuple((x is None, str(x)) for x in r)
    assert sorted(got.collect(), key=key) == sorted(batch.collect(), key=key)


def test_broadcast_guard(spark):
    from tillwright.operators.dims import bounded_broadcast, row_width
    small = spark.range(0, 10)
    assert "broadcast" in bounded_broadcast(small, max_rows=10)._jdf.queryExecution().logical().toString().lower()
    big = spark.range(0, 11)
    assert "broadcast" not in bounded_broadcast(big, max_rows=10)._jdf.queryExecution().logical().toString().lower()
    wide = spark.range(0, 10).selectExpr("id", "repeat('x', 5) AS s")
    assert "broadcast" not in bounded_broadcast(wide, max_bytes=row_width(wide.schema) * 5)._jdf.queryExecution() \
        .logical().toString().lower()
