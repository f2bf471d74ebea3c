"""Stock rolled forward one local day at a time.

Each day starts from the stored position of the day before and stores its own: stock and on-order of every key so far.
A day can therefore be run again on its own.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright import schemas
from tillwright.operators import inventory as inv
from tillwright.operators.dims import DIMENSION_MAX_ROWS
from tillwright.operators.segmented import replay_segmented
from tillwright.plans.tables import current_version, store_version, table_in, version_path
from tillwright.session import new_work_dir

POSITION = "store_id long, item_id long, qty_in_stock int, qty_on_order int, sales_date date, position_date date"


def scans_by_day(scans: DataFrame) -> DataFrame:
    """``scans`` (with ``sales_date``) written to one folder a day, so that each day reads its own files only."""
    path = new_work_dir(scans.sparkSession, "scans-by-day")
    scans.repartitionByRange("sales_date", *inv.KEY).write.partitionBy("sales_date").parquet(path)
    return scans.sparkSession.read.schema(scans.schema).parquet(path)


def position_path(warehouse: str, day: date | None) -> str:
    """Table of the position at the end of ``day``; without a day, the counted stock before the first."""
    return table_in(warehouse, "inventory/positions", str(day or "opening"))


def _stored(spark, warehouse: str, day: date | None) -> str:
    path = position_path(warehouse, day)
    return version_path(path, current_version(spark, path))


def day_sizes(scans: DataFrame) -> dict[date, tuple[int, int, int]]:
    """Per day: its keys, the scans of its heaviest key, and all its scans."""
    rows = scans.groupBy("sales_date", *inv.KEY).count().groupBy("sales_date").agg(F.count("*"), F.max("count"), F.sum("count"))
    return {day: tuple(sizes) for day, *sizes in rows.collect()}


def roll_day(scans: DataFrame, warehouse: str, day: date, before: date | None, sizes: tuple[int, int, int] | None = None) -> None:
    """Apply the scans of one day to the stored position of the day ``before``, and store the new position.

    Keys without a scan that day keep their stock, with the ``sales_date`` of their last one; their rows are copied
    without a shuffle. ``sizes`` are the day's :func:`day_sizes`, which are counted if not given.
    """
    spark = scans.sparkSession
    scans = scans.where(F.col("sales_date") == F.lit(day))
    n_keys, heaviest, total = sizes or day_sizes(scans)[day]
    small = F.broadcast if n_keys <= DIMENSION_MAX_ROWS else lambda df: df
    opening = spark.read.schema(POSITION).parquet(_stored(spark, warehouse, before))
    today = small(scans.select(*inv.KEY).distinct())
    rows = scans.join(small(opening.join(today, inv.KEY, "left_semi").select(
        *inv.KEY, F.col("qty_in_stock").alias("open_stock"), F.col("qty_on_order").alias("open_on_order"))), inv.KEY, "left")
    hot = inv.has_hot_key(heaviest, total, int(spark.conf.get("spark.sql.shuffle.partitions")))
    entries = replay_segmented(rows) if hot else inv.replay_by_key(rows)
    closing = inv.current_counts(entries).select(*inv.KEY, "qty_in_stock", "qty_on_order", F.lit(day).alias("sales_date"))
    position = opening.select(*closing.columns).join(today, inv.KEY, "left_anti").unionByName(closing)
    store_version(position.withColumn("position_date", F.lit(day)), position_path(warehouse, day), T.StructType.fromDDL(POSITION))


def roll_forward(scans: DataFrame, items: DataFrame, counts: DataFrame, warehouse: str) -> DataFrame:
    """Closing stock and on-order per store, item and local day with a scan, each day stored before the next one runs.

    ``scans`` carries ``restock`` and ``sales_date``. The loop runs over days, whatever the number of scans.
    """
    spark = scans.sparkSession
    staged = scans_by_day(inv.inventory_scans(scans.where("sales_date IS NOT NULL"), items))
    sizes = day_sizes(staged)
    days = sorted(sizes)
    counted = inv.latest_counts(counts).select(*inv.KEY, "qty_in_stock", F.coalesce("qty_on_order", F.lit(0)).alias("qty_on_order"))
    none = F.lit(None).cast("date")
    store_version(counted.withColumns({"sales_date": none, "position_date": none}), position_path(warehouse, None))
    for before, day in zip([None, *days], days):
        roll_day(staged, warehouse, day, before, sizes[day])
    stored = [_stored(spark, warehouse, day) for day in [None, *days]]
    return spark.read.schema(POSITION).parquet(*stored).where("sales_date = position_date").select(
        *inv.KEY, "sales_date", "qty_in_stock", "qty_on_order")
