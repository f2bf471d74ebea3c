"""Sales reports over bronze scans and the silver monthly table.

Bronze reports price a scan at its scanned ``unit_price``; silver reports use
the catalog price carried by sales detail.  Every report groups current
scans (voids and copies resolved) and joins the small dimensions map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.money import line_amount, total
from tillwright.functions.scan_time import hour_start, local_time, month_start
from tillwright.operators.dims import bounded_broadcast
from tillwright.operators.sales import CURRENT_VALID_SCANS_CTE, SCAN_TS_SQL, current_bronze
from tillwright.operators.scans import CURRENT_ROWS_CTE


def _scan_sales():
    """Scanned-price revenue of a line as an exact decimal (NULL price adds nothing)."""
    return line_amount("unit_qty", "unit_price", "decimal(21,2)")


def top_categories(scans: DataFrame, stores: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest scanned-price sales over current scans.

    After the copies are collapsed the joins run map-side, the category totals
    are combined before their shuffle, and names are attached to the handful
    of totals at the end.  Ties break by ``category_code``; a NULL total ranks
    last.
    """
    lines = (current_bronze(scans)
             .join(stores.select("store_id"), "store_id", "left_semi")
             .join(catalog.select("item_upc", "category_code"), "item_upc"))
    totals = (lines.groupBy("category_code")
              .agg(F.sum("unit_qty").cast("bigint").alias("net_units"),
                   total(_scan_sales()).alias("net_sales")))
    names = catalog.select("category_code", "category_name").distinct()
    return (totals.join(bounded_broadcast(names), "category_code")
            .orderBy(F.desc_nulls_last("net_sales"), F.asc("category_code"))
            .limit(k)
            .select("category_code", "category_name", "net_units", "net_sales"))


def hourly_summary(scans: DataFrame, stores: DataFrame, catalog: DataFrame, as_of=None) -> DataFrame:
    """Hourly scanned-price sales per store and category, tagged ``H`` for loading.

    ``row_timestamp`` is ``as_of`` (an instant) on every row, or the current
    time when it is not given.
    """
    cur = current_bronze(scans)
    lines = (cur.join(stores.select("store_id"), "store_id", "left_semi")
             .join(catalog.select("item_upc", "category_code"), "item_upc")
             .withColumn("sales_day_hour", hour_start("scan_ts")))
    agg = (lines.groupBy("sales_day_hour", "store_id", "category_code")
           .agg(F.sum("unit_qty").cast("bigint").alias("net_units"),
                total(_scan_sales()).alias("net_sales")))
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    st = stores.select("store_id", F.col("timezone").alias("region"), "state")
    names = catalog.select("category_code", "category_name").distinct()
    return (agg.join(st, "store_id").join(bounded_broadcast(names), "category_code")
            .select("sales_day_hour", "region", "state", "store_id", "category_code",
                    "category_name", "net_units", "net_sales",
                    F.lit("H").alias("row_status"), stamp.alias("row_timestamp"))
            .orderBy("sales_day_hour", "category_code", "category_name", "region", "state",
                     "store_id"))


def monthly_item_sales(scans: DataFrame, stores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly scanned-price units and sales per item, state and region."""
    cur = current_bronze(scans)
    st = stores.select("store_id", "state", F.col("timezone").alias("region"))
    lines = (cur.join(st, "store_id")
             .join(catalog.select("item_upc", "category_code", "category_name"), "item_upc")
             .withColumn("year_month", month_start("scan_ts")))
    return (lines.groupBy("year_month", "item_upc", "state", "region", "category_code",
                          "category_name")
            .agg(F.sum("unit_qty").cast("bigint").alias("net_units"),
                 total(_scan_sales()).alias("net_sales")))


def region_category_sales(monthly: DataFrame) -> DataFrame:
    """Catalog-price units and sales per region and category, largest sales first."""
    return (monthly.groupBy("region", "category_name")
            .agg(F.sum("net_units").cast("bigint").alias("net_units"),
                 total("net_sales").alias("net_sales"))
            .orderBy(F.desc_nulls_last("net_sales"), F.asc("region"), F.asc("category_name")))


def store_daily_sales(scans: DataFrame, stores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog-price units and sales per store and local day over current scans."""
    cur = current_bronze(scans)
    lines = (cur.join(stores.select("store_id"), "store_id", "left_semi")
             .join(catalog.select("item_upc", "item_price"), "item_upc"))
    return (lines.groupBy("store_id", F.to_date("scan_ts").alias("sales_date"))
            .agg(F.count(F.lit(1)).alias("scans"), F.sum("unit_qty").cast("bigint").alias("net_units"),
                 total(line_amount("unit_qty", "item_price", "decimal(21,2)")).alias("net_sales")))


NO_REGION = "no region"


def sales_pivot(monthly: DataFrame, regions=None) -> DataFrame:
    """One row per category and one catalog-price sales column per region.

    Naming ``regions`` fixes the output columns and spares Spark the pass
    that finds the distinct values.  Sales of stores without a region have
    the last column, ``no region``.
    """
    grouped = monthly.withColumn("region", F.coalesce("region", F.lit(NO_REGION))).groupBy("category_name")
    pivoted = grouped.pivot("region", [*regions, NO_REGION]) if regions is not None else grouped.pivot("region")
    return pivoted.agg(total("net_sales"))


def project_columns(df: DataFrame, mapping) -> DataFrame:
    """Select and rename columns, e.g. ``{"timezone": "region"}``; order follows ``mapping``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in dict(mapping).items()])


def top_month_categories(monthly: DataFrame, k: int = 10, per_month: bool = False) -> DataFrame:
    """Category sales by month, earliest month first and largest sales within it.

    By default only the first ``k`` rows overall are kept, so the earliest
    month with ``k`` or more categories fills the result; ``per_month`` keeps
    the top ``k`` of every month instead.
    """
    by_month = (monthly.groupBy("year_month", "category_name")
                .agg(F.sum("net_units").cast("bigint").alias("net_units"),
                     total("net_sales").alias("net_sales")))
    order = [F.asc("year_month"), F.desc_nulls_last("net_sales"), F.asc("category_name")]
    if per_month:
        w = Window.partitionBy("year_month").orderBy(F.desc_nulls_last("net_sales"),
                                                     F.asc("category_name"))
        return (by_month.withColumn("_rank", F.row_number().over(w))
                .where(F.col("_rank") <= k).drop("_rank").orderBy(*order))
    return by_month.orderBy(*order).limit(k)


def region_category_revenue(scans: DataFrame, stores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog-price revenue per region and category; scan time is not needed."""
    cur = current_bronze(scans, require_time=False)
    st = stores.select("store_id", F.col("timezone").alias("region"))
    lines = (cur.join(st, "store_id")
             .join(catalog.select("item_upc", F.col("category_name").alias("category"),
                                  "item_price"), "item_upc"))
    return (lines.groupBy("region", "category")
            .agg(total(line_amount("unit_qty", "item_price", "decimal(21,2)")).alias("net_sales")))


def scaled_sales_features(revenue: DataFrame, factor: float = 0.001) -> DataFrame:
    """Revenue per category and region as a double plus a scaled copy for charts."""
    return (revenue.groupBy("category", "region")
            .agg(F.sum("net_sales").cast("double").alias("net_sales"))
            .withColumn("scaled_net_sales", F.col("net_sales") * F.lit(factor)))


def store_period_sales(scans: DataFrame, items: DataFrame, start: str, end: str,
                       store_id=None) -> DataFrame:
    """Scanned-price sales per store with ``start <= time <= end`` (both inclusive).

    With ``store_id`` the filter reaches the Parquet scan; without it every
    store gets its own row.
    """
    rows = scans if store_id is None else scans.where(F.col("store_id") == F.lit(store_id))
    cur = current_bronze(rows)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return (cur.where(F.col("scan_ts").between(lo, hi))
            .join(items.select("item_upc"), "item_upc", "left_semi")
            .groupBy("store_id")
            .agg(total(_scan_sales()).alias("total_sales")))


def last_scan_per_store(scans: DataFrame) -> DataFrame:
    """Latest valid scan time per store id, over every row."""
    return (scans.select("store_id", local_time("scan_datetime").alias("t"))
            .where(F.col("t").isNotNull())
            .groupBy("store_id").agg(F.max("t").alias("last_scan_time")))


def category_sales_by_item_id(scans: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    """Scanned-price sales per category name, reaching items through ``item_id``."""
    cur = current_bronze(scans)
    ids = items.select("item_upc", "item_id")
    by_id = items.select("item_id", "category_code")
    cats = categories.select("category_code", "category_name")
    return (cur.join(ids, "item_upc").join(by_id, "item_id").join(bounded_broadcast(cats), "category_code")
            .groupBy("category_name")
            .agg(total(_scan_sales()).alias("category_sales")))


def price_basis_variance(scans: DataFrame, stores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month and category: sales at the scanned price against today's catalog price."""
    cur = current_bronze(scans).where(F.col("unit_price").isNotNull())
    lines = (cur.join(stores.select("store_id"), "store_id", "left_semi")
             .join(catalog.select("item_upc", "category_code", "item_price"), "item_upc")
             .withColumn("year_month", month_start("scan_ts")))
    agg = (lines.groupBy("year_month", "category_code")
           .agg(total(_scan_sales()).alias("scan_sales"),
                total(line_amount("unit_qty", "item_price", "decimal(21,2)")).alias("catalog_sales")))
    names = catalog.select("category_code", "category_name").distinct()
    return (agg.join(bounded_broadcast(names), "category_code")
            .select("year_month", "category_code", "category_name", "scan_sales", "catalog_sales",
                    (F.col("catalog_sales") - F.col("scan_sales")).cast("decimal(20,2)")
                    .alias("difference")))


def scan_count_by_timezone(batches: DataFrame, stores: DataFrame) -> DataFrame:
    """Lane-batch scans per store timezone, each batch id counted once.

    Counting uses the array size of each batch, so the batches never need to
    be exploded; re-sent batches are identical and collapse on ``batch_id``.
    """
    per_batch = (batches.select("batch_id", "store_id",
                                F.coalesce(F.size("scans"), F.lit(0)).alias("n"))
                 .withColumn("n", F.greatest(F.col("n"), F.lit(0)))
                 .groupBy("batch_id", "store_id").agg(F.max("n").alias("n")))
    return (per_batch.join(stores.select("store_id", "timezone"), "store_id")
            .groupBy("timezone").agg(F.sum("n").cast("bigint").alias("scan_count")))


def stores_by_timezone(stores: DataFrame) -> DataFrame:
    """Distinct store timezones with their store ids in ascending order."""
    return (stores.where(F.col("timezone").isNotNull())
            .groupBy("timezone")
            .agg(F.sort_array(F.collect_set("store_id")).alias("store_ids"))
            .withColumn("store_count", F.size("store_ids").cast("bigint")))


def store_centroid(stores: DataFrame) -> DataFrame:
    """Mean store location per timezone plus one overall row named ``ALL``."""
    return (stores.rollup("timezone")
            .agg(F.grouping("timezone").alias("_all"),
                 F.count(F.lit(1)).alias("store_count"),
                 F.avg("latitude").alias("latitude"),
                 F.avg("longitude").alias("longitude"))
            .select(F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("timezone"))
                    .alias("timezone"), "store_count", "latitude", "longitude"))


def daily_category_summary(scans: DataFrame, stores: DataFrame, catalog: DataFrame,
                           as_of: str) -> DataFrame:
    """Catalog-price category sales tagged by period status at local time ``as_of``.

    ``H`` rows are hours that ended by ``as_of``, ``D`` rows are days that
    ended by it, and one ``I`` row per category holds the running total of the
    day containing ``as_of``.  Hourly totals are computed once and the daily
    rows are rolled up from them, so the scans are shuffled only once.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    cur = current_bronze(scans).where(F.col("scan_ts") <= cutoff)
    lines = (cur.join(stores.select("store_id"), "store_id", "left_semi")
             .join(catalog.select("item_upc", "category_code", "item_price"), "item_upc")
             .withColumn("hour", hour_start("scan_ts")))
    hourly = (lines.groupBy("category_code", "hour")
              .agg(F.sum("unit_qty").cast("bigint").alias("net_units"),
                   F.sum(line_amount("unit_qty", "item_price", "decimal(21,2)")).alias("net_sales")))
    day = F.to_date("hour").cast("timestamp_ntz")
    as_of_day = F.to_date(cutoff).cast("timestamp_ntz")
    h_rows = (hourly.where(F.col("hour") + F.expr("INTERVAL 1 HOUR") <= cutoff)
              .select(F.col("hour").alias("period_start"), F.lit("H").alias("row_status"),
                      "category_code", "net_units", "net_sales"))
    daily = (hourly.withColumn("period_start", day)
             .groupBy("category_code", "period_start")
             .agg(F.sum("net_units").alias("net_units"), F.sum("net_sales").alias("net_sales")))
    d_rows = (daily.where(F.col("period_start") + F.expr("INTERVAL 1 DAY") <= cutoff)
              .withColumn("row_status", F.lit("D")))
    i_rows = (daily.where(F.col("period_start") == as_of_day)
              .withColumn("row_status", F.lit("I")))
    names = catalog.select("category_code", "category_name").distinct()
    cols = ["period_start", "row_status", "category_code", "net_units", "net_sales"]
    return (h_rows.select(*cols).unionByName(d_rows.select(*cols)).unionByName(i_rows.select(*cols))
            .join(bounded_broadcast(names), "category_code")
            .select("period_start", "row_status", "category_code", "category_name",
                    F.col("net_units").cast("bigint").alias("net_units"),
                    F.col("net_sales").cast("decimal(20,2)").alias("net_sales")))


# DuckDB statements of the same results, used by the tests as independent checks.
# ``{as_of}`` and similar fields are filled with literals by the caller.
TOP_CATEGORIES_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT category_code, category_name, CAST(sum(unit_qty) AS BIGINT) AS net_units,
       CAST(sum(unit_qty * unit_price) AS DECIMAL(20,2)) AS net_sales
FROM lines GROUP BY category_code, category_name
ORDER BY net_sales DESC NULLS LAST, category_code LIMIT 10
"""

HOURLY_SUMMARY_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT date_trunc('hour', scan_ts)::TIMESTAMP AS sales_day_hour, region, state, store_id,
       category_code, category_name, CAST(sum(unit_qty) AS BIGINT) AS net_units,
       CAST(sum(unit_qty * unit_price) AS DECIMAL(20,2)) AS net_sales, 'H' AS row_status,
       TIMESTAMPTZ '{{as_of}}+00' AS row_timestamp
FROM lines GROUP BY ALL
ORDER BY sales_day_hour, category_code, category_name, region, state, store_id
"""

MONTHLY_ITEM_SALES_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT date_trunc('month', scan_ts)::TIMESTAMP AS year_month, item_upc, state, region,
       category_code, category_name, CAST(sum(unit_qty) AS BIGINT) AS net_units,
       CAST(sum(unit_qty * unit_price) AS DECIMAL(20,2)) AS net_sales
FROM lines GROUP BY ALL
"""

REGION_CATEGORY_SALES_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT region, category_name, CAST(sum(unit_qty) AS BIGINT) AS net_units,
       CAST(sum(CAST(unit_qty * item_price AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS net_sales
FROM lines GROUP BY ALL ORDER BY net_sales DESC, region, category_name
"""

TOP_MONTH_CATEGORIES_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT date_trunc('month', scan_ts)::TIMESTAMP AS year_month, category_name,
       CAST(sum(unit_qty) AS BIGINT) AS net_units,
       CAST(sum(CAST(unit_qty * item_price AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS net_sales
FROM lines GROUP BY ALL ORDER BY year_month, net_sales DESC, category_name LIMIT 10
"""

REGION_CATEGORY_REVENUE_SQL = f"""
WITH {CURRENT_ROWS_CTE}, cur AS (SELECT * FROM current)
SELECT s.timezone AS region, k.category_name AS category,
       CAST(sum(c.unit_qty * i.item_price) AS DECIMAL(20,2)) AS net_sales
FROM cur c JOIN stores s ON c.store_id = s.store_id JOIN item_master i ON c.item_upc = i.item_upc
JOIN item_categories k ON i.category_code = k.category_code GROUP BY ALL
"""

SCALED_SALES_FEATURES_SQL = f"""
WITH r AS ({REGION_CATEGORY_REVENUE_SQL})
SELECT category, region, CAST(net_sales AS DOUBLE) AS net_sales,
       CAST(net_sales AS DOUBLE) * 0.001 AS scaled_net_sales FROM r
"""

STORE_PERIOD_SALES_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT c.store_id, CAST(sum(c.unit_qty * c.unit_price) AS DECIMAL(20,2)) AS total_sales
FROM cur c WHERE c.item_upc IN (SELECT item_upc FROM item_master)
  AND c.scan_ts BETWEEN TIMESTAMP '{{start}}' AND TIMESTAMP '{{end}}'
GROUP BY c.store_id
"""

LAST_SCAN_PER_STORE_SQL = f"""
SELECT store_id, max(t) AS last_scan_time
FROM (SELECT store_id, {SCAN_TS_SQL} AS t FROM pos_scans) WHERE t IS NOT NULL GROUP BY store_id
"""

CATEGORY_SALES_BY_ITEM_ID_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT k.category_name, CAST(sum(c.unit_qty * c.unit_price) AS DECIMAL(20,2)) AS category_sales
FROM cur c JOIN item_master u ON c.item_upc = u.item_upc JOIN item_master i ON u.item_id = i.item_id
JOIN item_categories k ON i.category_code = k.category_code GROUP BY k.category_name
"""

PRICE_BASIS_VARIANCE_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT date_trunc('month', scan_ts)::TIMESTAMP AS year_month, category_code, category_name,
       CAST(sum(unit_qty * unit_price) AS DECIMAL(20,2)) AS scan_sales,
       CAST(sum(unit_qty * item_price) AS DECIMAL(20,2)) AS catalog_sales,
       CAST(sum(unit_qty * item_price) - sum(unit_qty * unit_price) AS DECIMAL(20,2)) AS difference
FROM lines WHERE unit_price IS NOT NULL GROUP BY ALL
"""

SCAN_COUNT_BY_TIMEZONE_SQL = """
WITH b AS (SELECT DISTINCT batch_id, store_id, coalesce(len(scans), 0) AS n FROM scan_batches)
SELECT s.timezone, CAST(sum(b.n) AS BIGINT) AS scan_count
FROM b JOIN stores s ON b.store_id = s.store_id GROUP BY s.timezone
"""

STORES_BY_TIMEZONE_SQL = """
SELECT timezone, list_sort(list_distinct(list(store_id))) AS store_ids,
       CAST(count(DISTINCT store_id) AS BIGINT) AS store_count
FROM stores WHERE timezone IS NOT NULL GROUP BY timezone
"""

STORE_CENTROID_SQL = """
SELECT timezone, count(*) AS store_count, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM stores GROUP BY timezone
UNION ALL
SELECT 'ALL', count(*), avg(latitude), avg(longitude) FROM stores
"""

DAILY_CATEGORY_SUMMARY_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE},
l AS (SELECT *, date_trunc('hour', scan_ts)::TIMESTAMP AS hr, date_trunc('day', scan_ts)::TIMESTAMP AS dy
      FROM lines WHERE scan_ts <= TIMESTAMP '{{as_of}}'),
h AS (SELECT hr AS period_start, 'H' AS row_status, category_code, category_name,
             sum(unit_qty) AS u, sum(unit_qty * item_price) AS s
      FROM l WHERE hr + INTERVAL 1 HOUR <= TIMESTAMP '{{as_of}}'
      GROUP BY hr, category_code, category_name),
d AS (SELECT dy AS period_start,
             CASE WHEN dy + INTERVAL 1 DAY <= TIMESTAMP '{{as_of}}' THEN 'D' ELSE 'I' END AS row_status,
             category_code, category_name, sum(unit_qty) AS u, sum(unit_qty * item_price) AS s
      FROM l GROUP BY dy, category_code, category_name)
SELECT period_start, row_status, category_code, category_name, CAST(u AS BIGINT) AS net_units,
       CAST(s AS DECIMAL(20,2)) AS net_sales FROM h
UNION ALL
SELECT period_start, row_status, category_code, category_name, CAST(u AS BIGINT),
       CAST(s AS DECIMAL(20,2)) FROM d
WHERE row_status = 'D' OR period_start = date_trunc('day', TIMESTAMP '{{as_of}}')::TIMESTAMP
"""

SALES_PIVOT_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT category_name,
""" + "".join(
    f"       CAST(sum(CAST(unit_qty * item_price AS DECIMAL(10,2))) FILTER (WHERE region = '{r}') AS DECIMAL(20,2)) AS \"{r}\",\n"
    for r in ["AKST (GMT-09)", "CST (GMT-06)", "EST (GMT-05)", "HST (GMT-10)", "MST (GMT-07)", "PST (GMT-08)"]
) + """
       CAST(sum(CAST(unit_qty * item_price AS DECIMAL(10,2))) FILTER (WHERE region IS NULL) AS DECIMAL(20,2)) AS "no region"
FROM lines GROUP BY category_name
"""

STORE_DAILY_SALES_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE}
SELECT store_id, CAST(scan_ts AS DATE) AS sales_date, count(*) AS scans,
       CAST(sum(unit_qty) AS BIGINT) AS net_units,
       CAST(sum(unit_qty * item_price) AS DECIMAL(20,2)) AS net_sales
FROM lines GROUP BY ALL
"""
