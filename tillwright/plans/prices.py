"""Jobs on catalog prices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright import schemas
from tillwright.operators import prices
from tillwright.operators.dims import bounded_broadcast
from tillwright.operators.scans import current_scans
from tillwright.plans.tables import table_in
from tillwright.session import new_work_dir
from tillwright.sources.lake import read_table
from tillwright.streaming.changelog import DELETED, next_batch_id, read_latest, write_batch

VERSION_KEY = ["item_id", "version"]
ITEM_VERSIONS = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("version", T.IntegerType()),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    *[f for f in schemas.ITEM_CHANGES.fields if f.name in ("category_code", "item_price", "item_upc", "repl_qty", "_frequency")],
    T.StructField(DELETED, T.BooleanType())])


def price_in_effect_at_scan(spark: SparkSession, root: str) -> DataFrame:
    scans, *others = (read_table(spark, root, name) for name in ("pos_scans", "stores", "item_master", "item_changes"))
    return prices.price_in_effect(current_scans(scans), *others)


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    scans, *others = (read_table(spark, root, name) for name in ("pos_scans", "stores", "item_master", "item_changes"))
    return prices.price_change_effect(current_scans(scans), *others)


def item_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bring the stored history of the item master up to date with the changes that it hasn't seen, late ones included.

    Only items with such changes are worked out anew, from all their changes so far; versions that no longer exist are
    deleted. ``item_changes`` may hold the whole feed or only new rows; ``item_master`` is the state before any of them.
    """
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    history, seen = (table_in(warehouse, "items", name) for name in ("history", "history_changes"))
    known = read_latest(spark, seen, schemas.ITEM_CHANGES, "change_seq")
    new = read_table(spark, root, "item_changes").dropDuplicates(["change_seq"]).join(known.select("change_seq"), "change_seq", "left_anti")
    items, changes = read_table(spark, root, "item_master"), known.unionByName(new)
    batch = next_batch_id(spark, history)
    if batch == 0 or not new.isEmpty():
        stored = read_latest(spark, history, ITEM_VERSIONS, VERSION_KEY)
        if batch:
            touched = bounded_broadcast(new.select("item_id").distinct())
            items, changes, stored = (table.join(touched, "item_id", "left_semi") for table in (items, changes, stored))
        versions = prices.item_history(items, changes).withColumn(DELETED, F.lit(False))
        gone = stored.join(versions, VERSION_KEY, "left_anti").withColumn(DELETED, F.lit(True))
        write_batch(versions.unionByName(gone), history, batch)
        write_batch(new, seen, next_batch_id(spark, seen))  # last, so that a failed run takes its changes again
    return read_latest(spark, history, ITEM_VERSIONS, VERSION_KEY).drop(DELETED)
