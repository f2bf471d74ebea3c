"""Stock rules on a stream: stock goes on from the counts logged by earlier micro-batches."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tillwright import schemas
from tillwright.operators import inventory as inv
from tillwright.streaming import jobs

NOON = datetime(2026, 11, 1, 12)
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def test_replayed_batch_repeats_its_entries(spark, scratch):
    """The second batch goes on from the first, and running it again changes nothing, although the log was folded."""
    counts = spark.createDataFrame([(1, 10, 5, None, NOON)], schemas.INVENTORY_COUNTS)
    sink = jobs._stock_sink(counts, f"{scratch}/ledger", f"{scratch}/counts", 100, 1)
    batch = lambda name, qty: spark.createDataFrame(
        [(1, 10, name, qty, 2, "none", NOON)],
        "store_id long, item_id long, scan_id string, unit_qty int, repl_qty int, restock string, arrival_ts timestamp")
    sink(batch("a", 1), 0)
    for _ in range(2):
        sink(batch("b", 3), 1)
        entries = spark.read.json(f"{scratch}/ledger/entries").select("seq", "trx_type", "qty_in_stock", "qty_on_order")
        assert sorted(spark_rows(entries)) == [(1, "Sale", 4, 0), (2, "Order", 1, 2), (2, "Sale", 1, 0)]


def test_scans_are_prepared_once(spark, scratch):
    """Counting the scans of each key doesn't read and decode a micro-batch again."""
    prepared = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def store(number):
        prepared.add(1)
        return number

    scans = spark.createDataFrame(
        [(k, 10, "a", 1, 2, "none", NOON) for k in range(5)],
        "store_id long, item_id long, scan_id string, unit_qty int, repl_qty int, restock string, arrival_ts timestamp")
    sink = jobs._stock_sink(spark.createDataFrame([], schemas.INVENTORY_COUNTS), f"{scratch}/ledger", f"{scratch}/counts", 100, None)
    sink(scans.withColumn("store_id", store("store_id")), 0)
    assert spark.read.json(f"{scratch}/ledger/entries").count() == 10
    assert prepared.value == 5


def test_topic_in_a_plain_session(spark, scratch):
    """The job needs no special state store."""
    text = json.dumps({"scan_id": "s", "store_id": 1, "scan_datetime": "2026-11-01 12:00:00", "item_upc": "u", "unit_qty": 1,
                       "unit_price": 1.5})  # made up for the test
    spark.createDataFrame([(0, text), (1, "{")], "msg_offset long, value string").write.parquet(f"{scratch}/in")
    items = spark.createDataFrame([(10, "u", 4)], "item_id long, item_upc string, repl_qty int")
    stream = spark.readStream.schema("msg_offset long, value string").parquet(f"{scratch}/in") \
        .withColumn("msg_ts", F.lit(NOON))
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        for query in jobs.inventory_from_topic(stream, items, spark.createDataFrame([], schemas.INVENTORY_COUNTS), F.lit(inv.NONE),
                                               f"{scratch}/ledger", f"{scratch}/counts", f"{scratch}/rejects", f"{scratch}/ckpt"):
            query.awaitTermination()
    finally:
        spark.conf.set(PROVIDER, before)
    assert spark.read.json(f"{scratch}/ledger/entries").count() == 2
    assert spark.read.parquet(f"{scratch}/rejects").count() == 1
