"""Bronze scans: void resolution, redelivered copies and item lookup.

A void repeats a scan's id and columns with quantity 0 and can arrive before
or after the scan; redelivered copies repeat a row exactly.  The current row
of a scan id is its latest arrival (ties broken by the row's own values, so
the choice never depends on input order), with quantity 0 when any row of the
id is a void.  When rows of one id disagree, the latest one is the scan.

The collapse is one aggregation on ``scan_id`` with map-side combining, so a
scan id repeated very many times is reduced inside each map task before the
shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCAN_ATTRIBUTES = ("store_id", "scan_datetime", "item_upc", "unit_price")


def resolve_copies(rows: DataFrame, attrs=SCAN_ATTRIBUTES, key: str = "scan_id",
                   order: str = "arrival_ts") -> DataFrame:
    """Collapse the rows of each ``key`` into its current row.

    The row with the greatest ``order`` supplies ``attrs`` and, unless some
    row is a void, ``unit_qty``.  Adds ``voided`` and ``last_<order>``.
    """
    latest = F.max(F.struct(F.col(order).alias("_o"), *[F.col(a) for a in attrs],
                            F.col("unit_qty"))).alias("_latest")
    grouped = rows.groupBy(key).agg(latest, F.bool_or(F.col("unit_qty") == 0).alias("voided"),
                                    F.max(order).alias(f"last_{order}"))
    return grouped.select(
        key, *[F.col(f"_latest.{a}").alias(a) for a in attrs],
        F.when(F.col("voided"), F.lit(0)).otherwise(F.col("_latest.unit_qty")).alias("unit_qty"),
        F.coalesce(F.col("voided"), F.lit(False)).alias("voided"), f"last_{order}")


def current_scans(scans: DataFrame) -> DataFrame:
    """The current bronze row of every scan id, with ``voided`` and ``last_arrival_ts``."""
    return resolve_copies(scans).select(
        "scan_id", "store_id", "scan_datetime", "item_upc", "unit_qty", "unit_price",
        "voided", "last_arrival_ts")


def lookup_products(scans: DataFrame, items: DataFrame) -> DataFrame:
    """Attach ``item_id`` and ``repl_qty`` by exact UPC; unknown UPCs are flagged ``rejected``.

    Every scan row is kept (voids and copies included), so matched and
    rejected rows can be split into separate tables with one filter each.
    """
    lookup = items.select("item_upc", "item_id", "repl_qty").where(F.col("item_upc").isNotNull())
    return (scans.join(lookup, "item_upc", "left")
            .withColumn("rejected", F.col("item_id").isNull())
            .select("scan_id", "store_id", "item_upc", "unit_qty", "arrival_ts",
                    "item_id", "repl_qty", "rejected"))


def split_lookup(looked_up: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Matched and rejected rows of :func:`lookup_products`."""
    return looked_up.where(~F.col("rejected")), looked_up.where(F.col("rejected"))


def void_rate_by_store(scans: DataFrame) -> DataFrame:
    """Share of distinct scan ids voided at each store (unknown stores included)."""
    per_scan = scans.groupBy("store_id", "scan_id").agg(
        F.bool_or(F.col("unit_qty") == 0).alias("voided"))
    return (per_scan.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("scans"),
                 F.count(F.when(F.col("voided"), 1)).alias("voided"))
            .withColumn("void_rate", F.col("voided") / F.col("scans")))


# DuckDB statements of the same results, used by the tests as independent checks.
# The current row of each scan id: latest arrival wins, a void anywhere zeroes it.
CURRENT_ROWS_CTE = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scan_id ORDER BY arrival_ts DESC NULLS LAST,
           store_id DESC NULLS LAST, scan_datetime DESC NULLS LAST, item_upc DESC NULLS LAST,
           unit_price DESC NULLS LAST, unit_qty DESC NULLS LAST) AS rn,
         bool_or(unit_qty = 0) OVER (PARTITION BY scan_id) AS voided,
         max(arrival_ts) OVER (PARTITION BY scan_id) AS last_arrival_ts
  FROM pos_scans),
current AS (
  SELECT scan_id, store_id, scan_datetime, item_upc,
         CASE WHEN voided THEN 0 ELSE unit_qty END AS unit_qty, unit_price, voided, last_arrival_ts
  FROM ranked WHERE rn = 1)
"""

CURRENT_SCANS_SQL = f"WITH {CURRENT_ROWS_CTE} SELECT * FROM current"

LOOKUP_PRODUCTS_SQL = """
SELECT s.scan_id, s.store_id, s.item_upc, s.unit_qty, s.arrival_ts, i.item_id, i.repl_qty,
       i.item_id IS NULL AS rejected
FROM pos_scans s LEFT JOIN item_master i ON s.item_upc = i.item_upc
"""

VOID_RATE_BY_STORE_SQL = """
WITH per_scan AS (SELECT store_id, scan_id, bool_or(unit_qty = 0) AS voided
                  FROM pos_scans GROUP BY store_id, scan_id)
SELECT store_id, count(*) AS scans, count(*) FILTER (WHERE voided) AS voided,
       count(*) FILTER (WHERE voided) / count(*) AS void_rate
FROM per_scan GROUP BY store_id
"""
