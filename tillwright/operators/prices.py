"""Catalog prices over time: the versions of each item, the price in effect at each scan, and what repricing did to sales.

The item master holds today's prices only. Its captured changes say when each earlier price held, so a scan can be held
against the price of its own moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.scan_time import local_time
from tillwright.functions.timezones import local_to_epoch_seconds, offset_hours
from tillwright.operators.changes import ITEM_COLUMNS
from tillwright.operators.dims import bounded_broadcast

PERIOD_SECONDS = 7 * 86400     # scans meet only the item versions that held in their week
DAY_MICROS = 86_400_000_000
EFFECT_DAYS = 7


def item_spans(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of every item, deletions included, with the span in which it held.

    Sequence numbers order an item's changes, whatever their times: a state ends at the earliest time of any later
    change, and one that would end before it starts never held.
    """
    values = [c for c in ITEM_COLUMNS if c != "item_id"]
    first = items.select("item_id", F.lit(None).cast("long").alias("change_seq"), F.lit("c").alias("op"),
                         F.lit(None).cast("timestamp").alias("valid_from"), *values)
    later = changes.dropDuplicates(["change_seq"]) \
        .select("item_id", "change_seq", "op", F.col("change_ts").alias("valid_from"), *values)
    after = Window.partitionBy("item_id").orderBy(F.col("change_seq").asc_nulls_first()) \
        .rowsBetween(1, Window.unboundedFollowing)
    return first.unionByName(later).withColumn("valid_to", F.min("valid_from").over(after)) \
        .where(F.col("valid_from").isNull() | F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))


def item_history(items: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per item version with the span it held; ``version`` counts each item's from 1."""
    order = Window.partitionBy("item_id").orderBy(F.col("valid_from").asc_nulls_first())
    return item_spans(items, changes).where("op <> 'd'").withColumn("version", F.row_number().over(order)) \
        .select("item_id", "version", "valid_from", "valid_to", *[c for c in ITEM_COLUMNS if c != "item_id"])


def with_instant(scans: DataFrame, stores: DataFrame) -> DataFrame:
    """Scans with the UTC ``instant`` of their local time; NULL without a valid time or a store with an offset."""
    offsets = bounded_broadcast(stores.select("store_id", offset_hours("timezone").alias("_offset")))
    instant = F.timestamp_seconds(local_to_epoch_seconds(local_time("scan_datetime"), "_offset"))
    return scans.join(offsets, "store_id", "left").withColumn("instant", instant).drop("_offset")


def _period(instant: Column) -> Column:
    return F.floor(F.unix_seconds(instant) / PERIOD_SECONDS)


def price_in_effect(scans: DataFrame, stores: DataFrame, items: DataFrame, changes: DataFrame) -> DataFrame:
    """Each current scan with the catalog price that its item had at that moment, and the gap to the price charged.

    A scan belongs to the item that had its UPC then, or to each of several. Item versions are repeated for each week in
    which they held and joined on UPC and week, so the scans of a busy item spread over many keys, and none is compared
    with prices of other weeks. Scans without a valid time, an offset or an item stay, without a price.
    """
    timed = with_instant(scans, stores)
    ends = timed.agg(F.min("instant"), F.max("instant")).first()
    held = item_spans(items, changes).where("op <> 'd' AND item_upc IS NOT NULL")
    if ends[0] is None:
        held = held.limit(0)
    lowest, highest = (F.lit(end).cast("timestamp") for end in ends)
    versions = held.where(F.coalesce(F.col("valid_from") <= highest, F.lit(True)) & F.coalesce(F.col("valid_to") > lowest, F.lit(True))) \
        .select("item_upc", "item_id", F.col("item_price").alias("price_in_effect"), "valid_from", "valid_to",
                F.explode(F.sequence(_period(F.greatest("valid_from", lowest)), _period(F.least("valid_to", highest)))).alias("_period"))
    timed, versions = timed.withColumn("_period", _period(F.col("instant"))).alias("s"), bounded_broadcast(versions).alias("v")
    then = (F.col("s.item_upc") == F.col("v.item_upc")) & (F.col("s._period") == F.col("v._period")) \
        & F.coalesce(F.col("v.valid_from") <= F.col("s.instant"), F.lit(True)) \
        & F.coalesce(F.col("v.valid_to") > F.col("s.instant"), F.lit(True))
    gap = F.col("unit_qty") * (F.col("unit_price") - F.col("price_in_effect"))
    return timed.join(versions, then, "left") \
        .select("scan_id", "store_id", "item_id", "unit_qty", "unit_price", "price_in_effect", gap.cast("decimal(20,2)").alias("amount_gap"))


def price_changes(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Updates that changed an item's price, with the price before and after."""
    order = Window.partitionBy("item_id").orderBy("change_seq")
    known = changes.dropDuplicates(["change_seq"]) \
        .withColumn("_first", F.row_number().over(order) == 1).withColumn("_before", F.lag("item_price").over(order))
    catalog = items.select("item_id", F.col("item_price").alias("_catalog"))
    return known.join(bounded_broadcast(catalog), "item_id", "left") \
        .withColumn("old_price", F.when(F.col("_first"), F.col("_catalog")).otherwise(F.col("_before"))) \
        .where((F.col("op") == "u") & (F.col("old_price") != F.col("item_price"))) \
        .select("change_seq", "item_id", "change_ts", "old_price", F.col("item_price").alias("new_price"), "item_upc")


def units_before(sold: DataFrame, marks: DataFrame) -> DataFrame:
    """Units of each UPC sold before each mark: ``marks`` (``item_upc``, ``at`` and others) with ``units``.

    ``sold`` has ``item_upc``, ``at`` (microseconds) and ``units``. Totals run within each day, and whole days are summed
    on their own, so no task sorts all sales of a busy item.
    """
    others = [c for c in marks.columns if c not in ("item_upc", "at")]
    rows = marks.withColumns({"_sale": F.lit(False), "units": F.lit(0).cast("long")}).unionByName(
        sold.groupBy("item_upc", "at").agg(F.sum("units").alias("units")).withColumn("_sale", F.lit(True)), allowMissingColumns=True) \
        .withColumn("_day", F.floor(F.col("at") / DAY_MICROS))
    so_far = Window.partitionBy("item_upc", "_day").orderBy("at", "_sale").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("item_upc").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("item_upc", "_day").agg(F.sum("units").alias("_total")) \
        .select("item_upc", "_day", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    return rows.withColumn("_today", F.sum("units").over(so_far)).where(~F.col("_sale")).join(days, ["item_upc", "_day"]) \
        .select("item_upc", "at", *others, (F.col("_today") + F.col("_earlier")).alias("units"))


def price_change_effect(scans: DataFrame, stores: DataFrame, items: DataFrame, changes: DataFrame,
                        days: int = EFFECT_DAYS) -> DataFrame:
    """Units of the item's UPC sold in the days before and after each price change, over all stores.

    Each span is the difference of two running totals, so a scan is read once however many spans hold it.
    """
    repriced = price_changes(items, changes)
    upcs = bounded_broadcast(repriced.where("item_upc IS NOT NULL").select("item_upc").distinct())
    sold = with_instant(scans.join(upcs, "item_upc", "left_semi"), stores).where("instant IS NOT NULL") \
        .select("item_upc", F.unix_micros("instant").alias("at"), F.col("unit_qty").cast("long").alias("units"))
    span = days * DAY_MICROS
    ends = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("end")
    marks = repriced.where("item_upc IS NOT NULL").select("item_upc", "change_seq", F.unix_micros("change_ts").alias("_at"), ends) \
        .select("item_upc", "change_seq", "end", (F.col("_at") + F.col("end") * F.lit(span)).alias("at"))
    until = lambda end: F.max(F.when(F.col("end") == end, F.col("units")))
    effect = units_before(sold, marks).groupBy("change_seq") \
        .agg((until(0) - until(-1)).alias("units_before"), (until(1) - until(0)).alias("units_after"))
    return repriced.join(effect, "change_seq", "left") \
        .select("change_seq", "item_id", "change_ts", "old_price", "new_price", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("units_before", "units_after")])


# DuckDB statements of the same results, used by the tests as independent checks.
ITEM_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM item_changes),
v AS (SELECT item_id, -1 AS seq, 'c' AS op, NULL::TIMESTAMPTZ AS valid_from, category_code, item_price, item_upc, repl_qty, _frequency
      FROM item_master
      UNION ALL SELECT item_id, change_seq, op, change_ts, category_code, item_price, item_upc, repl_qty, _frequency FROM c),
h AS (SELECT v.*, (SELECT min(change_ts) FROM c WHERE c.item_id = v.item_id AND c.change_seq > v.seq) AS valid_to FROM v)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version,
       valid_from, valid_to, category_code, item_price, item_upc, repl_qty, _frequency
FROM h WHERE op <> 'd' AND (valid_from IS NULL OR valid_to IS NULL OR valid_from < valid_to)
"""

# {current} is the statement of the current bronze scans.
SCAN_INSTANTS_CTE = """
scans AS (
  SELECT b.*, to_timestamp(epoch(CASE WHEN regexp_full_match(scan_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                      THEN try_strptime(scan_datetime, '%Y-%m-%d %H:%M:%S') END)
                           - 3600 * TRY_CAST(nullif(regexp_extract(timezone, 'GMT([+-][0-9]{2})', 1), '') AS INTEGER)) AS instant
  FROM ({current}) b LEFT JOIN stores USING (store_id))
"""

PRICE_IN_EFFECT_SQL = f"""
WITH {SCAN_INSTANTS_CTE}, h AS ({ITEM_HISTORY_SQL})
SELECT scan_id, store_id, item_id, unit_qty, unit_price, item_price AS price_in_effect,
       CAST(unit_qty * (unit_price - item_price) AS DECIMAL(20,2)) AS amount_gap
FROM scans s LEFT JOIN h ON s.item_upc = h.item_upc AND (valid_from IS NULL OR valid_from <= instant)
                        AND (valid_to IS NULL OR valid_to > instant) AND instant IS NOT NULL
"""

PRICE_CHANGE_EFFECT_SQL = f"""
WITH {SCAN_INSTANTS_CTE}, c AS (SELECT DISTINCT ON (change_seq) * FROM item_changes),
p AS (SELECT c.*, CASE WHEN row_number() OVER w = 1 THEN i.item_price ELSE lag(c.item_price) OVER w END AS old_price
      FROM c LEFT JOIN item_master i USING (item_id) WINDOW w AS (PARTITION BY c.item_id ORDER BY change_seq))
SELECT change_seq, item_id, change_ts, old_price, p.item_price AS new_price,
       CAST(coalesce(sum(unit_qty) FILTER (instant < change_ts), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(unit_qty) FILTER (instant >= change_ts), 0) AS BIGINT) AS units_after
FROM p LEFT JOIN scans s ON s.item_upc = p.item_upc AND instant >= change_ts - INTERVAL 168 HOUR AND instant < change_ts + INTERVAL 168 HOUR
WHERE op = 'u' AND old_price <> p.item_price GROUP BY ALL
"""
