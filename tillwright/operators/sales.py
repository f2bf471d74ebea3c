"""The silver sales models: items with categories, sales detail and monthly sales.

``region`` in every sales table is the store's timezone label, such as
``PST (GMT-08)``, because that is how the reports slice stores.  Silver uses
the item's current catalog price; the bronze reports use the scanned price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.money import line_amount, total
from tillwright.functions.scan_time import local_time, month_start
from tillwright.operators.dims import bounded_broadcast
from tillwright.operators.scans import CURRENT_ROWS_CTE, resolve_copies

CATALOG_PRICE = "catalog"
SCAN_PRICE = "scan"


def filter_items(items: DataFrame, max_id: int = 50000, category_code=None) -> DataFrame:
    """Items that can be scanned: ``item_id < max_id`` and optionally one category."""
    cond = F.col("item_id") < F.lit(max_id)
    if category_code is not None:
        cond = cond & (F.col("category_code") == F.lit(category_code))
    return items.where(cond)


def items_categories(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Items whose category exists, with UPC, category and catalog price."""
    return (items.select("item_id", "item_upc", "category_code", "item_price")
            .join(bounded_broadcast(categories.select("category_code", "category_name")), "category_code")
            .select("item_id", "item_upc", "category_code", "category_name", "item_price"))


def valid_time_scans(scans: DataFrame) -> DataFrame:
    """Scans whose time text is a real ``yyyy-MM-dd HH:mm:ss`` wall time, with ``scan_ts``."""
    return scans.withColumn("scan_ts", local_time("scan_datetime")).where(F.col("scan_ts").isNotNull())


def current_bronze(scans: DataFrame, require_time: bool = True) -> DataFrame:
    """Current scans (voids and copies resolved), optionally only those with a valid time."""
    cur = resolve_copies(scans)
    return valid_time_scans(cur) if require_time else cur


def enriched_lines(scans: DataFrame, stores: DataFrame, catalog: DataFrame,
                   require_time: bool = True) -> DataFrame:
    """Current scans joined to stores and to items with categories; unmatched rows drop.

    ``catalog`` is the output of :func:`items_categories` and ``stores`` should
    already be marked for broadcast by the caller after a size check.  The
    copies are collapsed before the joins so the only shuffle is the narrow
    one on ``scan_id``; both joins then run map-side.
    """
    cur = current_bronze(scans, require_time)
    st = stores.select("store_id", "city", "state", F.col("timezone").alias("region"))
    cat = catalog.select("item_upc", "item_id", "category_code", "category_name", "item_price")
    return cur.join(st, "store_id").join(cat, "item_upc")


def sales_detail(scans: DataFrame, stores: DataFrame, catalog: DataFrame,
                 price_basis: str = CATALOG_PRICE, with_item_id: bool = False) -> DataFrame:
    """One enriched row per current scan with a valid time.

    ``unit_price`` is the catalog price (or the scanned price with
    ``price_basis='scan'``) and ``net_sale = unit_qty * unit_price``.
    """
    lines = enriched_lines(scans, stores, catalog)
    price = F.col("item_price") if price_basis == CATALOG_PRICE else F.col("unit_price")
    cols = [F.col("scan_id"), F.col("scan_ts").alias("scan_datetime"), F.col("item_upc"),
            price.alias("unit_price"), F.col("unit_qty"),
            line_amount("unit_qty", price).alias("net_sale"),
            "category_code", "category_name", "store_id", "city", "state", "region"]
    if with_item_id:
        cols.append("item_id")
    return lines.select(*cols)


def sales_by_month(detail: DataFrame) -> DataFrame:
    """Monthly units and sales per item and store from sales detail."""
    return (detail
            .withColumn("year_month", month_start("scan_datetime"))
            .groupBy("year_month", "item_upc", "category_code", "category_name",
                     "store_id", "city", "state", "region")
            .agg(F.sum("unit_qty").cast("bigint").alias("net_units"),
                 total("net_sale").alias("net_sales"))
            .select(F.year("year_month").alias("year"), F.month("year_month").alias("month"),
                    "year_month", "item_upc", "category_code", "category_name", "store_id",
                    "city", "state", "region", "net_units", "net_sales"))


# DuckDB statements of the same results, used by the tests as independent checks.
SCAN_TS_SQL = ("CASE WHEN regexp_full_match(scan_datetime, "
               "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
               "THEN try_strptime(scan_datetime, '%Y-%m-%d %H:%M:%S') END")

CURRENT_VALID_SCANS_CTE = f"""{CURRENT_ROWS_CTE},
cur AS (SELECT * FROM (SELECT *, {SCAN_TS_SQL} AS scan_ts FROM current) WHERE scan_ts IS NOT NULL),
lines AS (
  SELECT c.*, s.city, s.state, s.timezone AS region, i.item_id, i.category_code,
         k.category_name, i.item_price
  FROM cur c JOIN stores s ON c.store_id = s.store_id
  JOIN item_master i ON c.item_upc = i.item_upc
  JOIN item_categories k ON i.category_code = k.category_code)
"""

ITEMS_CATEGORIES_SQL = """
SELECT i.item_id, i.item_upc, i.category_code, k.category_name, i.item_price
FROM item_master i JOIN item_categories k ON i.category_code = k.category_code
"""

SALES_DETAIL_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT scan_id, scan_ts AS scan_datetime, item_upc, item_price AS unit_price, unit_qty,
       CAST(unit_qty * item_price AS DECIMAL(10,2)) AS net_sale, category_code, category_name,
       store_id, city, state, region
FROM lines
"""

SALES_BY_MONTH_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT CAST(year(scan_ts) AS INTEGER) AS year, CAST(month(scan_ts) AS INTEGER) AS month,
       date_trunc('month', scan_ts)::TIMESTAMP AS year_month, item_upc, category_code,
       category_name, store_id, city, state, region,
       CAST(sum(unit_qty) AS BIGINT) AS net_units,
       CAST(sum(CAST(unit_qty * item_price AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS net_sales
FROM lines GROUP BY ALL
"""

FILTER_ITEMS_SQL = "SELECT * FROM item_master WHERE item_id < 50000"
