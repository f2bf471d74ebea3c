"""Promotions: price sale lines with the best matching offer, count wins, seed new offers.

A promotion matches a line when the line's local date is within its dates
(both inclusive) and its region, category and item are each NULL (any) or
equal to the line's.  Offers do not stack: the cheapest line amount wins,
then the lowest ``promotion_id``, and only when it beats the list amount.

Matching is an equi-join on the date: promotions are expanded to one small
row per active day holding the array of that day's offers, broadcast after
a size check, and each line picks its best offer with array functions in
the same projection.  No line is ever paired with every promotion.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.ids import consecutive_ids, uniform_draw
from tillwright.operators.dims import bounded_broadcast
from tillwright.operators.sales import CURRENT_VALID_SCANS_CTE, current_bronze

PROMO_FIELDS = ["promotion_id", "discount_type", "discount_value", "region", "category_code", "item_id"]


def offer_amount(p: Column, qty: Column, price: Column) -> Column:
    """Line amount under offer ``p`` (a struct); NULL for an unknown offer type."""
    value = p["discount_value"]
    q = qty.cast("decimal(10,0)")
    return (F.when(p["discount_type"] == "PCT_OFF", F.round(q * price * (F.lit(100) - value) / F.lit(100), 2))
            .when(p["discount_type"] == "AMT_OFF", q * F.greatest(price - value, F.lit(Decimal("0.00"))))
            .when(p["discount_type"] == "NEW_PRICE", q * value)
            .when(p["discount_type"] == "BOGO", F.ceil(q / F.lit(2)) * price)
            .cast("decimal(20,2)"))


def offers_by_day(promotions: DataFrame) -> DataFrame:
    """One row per calendar day on which any promotion runs, with that day's offers."""
    valid = promotions.where(F.col("start_date") <= F.col("end_date"))
    days = valid.select(F.explode(F.sequence("start_date", "end_date")).alias("sales_date"),
                        F.struct(*PROMO_FIELDS).alias("offer"))
    return days.groupBy("sales_date").agg(F.collect_list("offer").alias("offers"))


def priced_lines(scans: DataFrame, stores: DataFrame, items: DataFrame, promotions: DataFrame) -> DataFrame:
    """Every current line with its best promotion (or none), list and net amount."""
    cur = current_bronze(scans)
    lines = (cur.join(stores.select("store_id", F.col("timezone").alias("line_region")), "store_id")
             .join(items.select("item_upc", F.col("item_id").alias("line_item"),
                                F.col("category_code").alias("line_category")), "item_upc")
             .withColumn("sales_date", F.to_date("scan_ts")))
    qty, price = F.col("unit_qty"), F.col("unit_price")
    list_amount = (qty.cast("decimal(10,0)") * price).cast("decimal(20,2)")

    def matches(p):
        return ((p["region"].isNull() | (p["region"] == F.col("line_region")))
                & (p["category_code"].isNull() | (p["category_code"] == F.col("line_category")))
                & (p["item_id"].isNull() | (p["item_id"] == F.col("line_item"))))

    offers = F.filter(F.coalesce(F.col("offers"), F.array()), matches)
    scored = F.transform(offers, lambda p: F.struct(offer_amount(p, qty, price).alias("amount"),
                                                    p["promotion_id"].alias("promotion_id")))
    best = F.array_min(F.filter(scored, lambda s: s["amount"].isNotNull()))
    eligible = (qty > 0) & price.isNotNull() & best.isNotNull() & (best["amount"] < list_amount)
    days = bounded_broadcast(offers_by_day(promotions))
    return (lines.join(days, "sales_date", "left")
            .select("scan_id",
                    F.when(eligible, best["promotion_id"]).alias("promotion_id"),
                    list_amount.alias("list_amount"),
                    F.when(eligible, best["amount"]).otherwise(list_amount).alias("net_amount")))


def promotion_conversions(priced: DataFrame, promotions: DataFrame) -> DataFrame:
    """Lines won per promotion (0 when none); the stored counter is ignored."""
    wins = priced.where(F.col("promotion_id").isNotNull()).groupBy("promotion_id") \
        .agg(F.count(F.lit(1)).cast("int").alias("conversions"))
    return (promotions.select("promotion_id").join(wins, "promotion_id", "left")
            .select("promotion_id", F.coalesce("conversions", F.lit(0)).alias("conversions")))


def refresh_conversions(promotions: DataFrame, conversions: DataFrame) -> DataFrame:
    """The promotions table with its conversions counter replaced by a fresh count."""
    return promotions.drop("conversions").join(conversions, "promotion_id", "left") \
        .select(*promotions.columns)


def seed_promotions(categories: DataFrame, promotions: DataFrame, as_of, seed, fraction: float = 0.3,
                    days: int = 7) -> DataFrame:
    """Append week-long percent-off offers for a random ``fraction`` of categories.

    Each category is drawn independently from a hash of the seed and its code;
    the percentage is ``floor(5 u^3 + 5)`` (5 to 9, mostly 5) for a second
    draw ``u``.  New ids follow the largest existing id in category order.
    """
    chosen = categories.where(uniform_draw(seed, "category_code") < F.lit(fraction))
    u = uniform_draw(f"{seed}:pct", "category_code")
    start = F.lit(as_of).cast("date")
    rows = chosen.select(
        "category_code", F.concat(F.lit("Save on "), F.col("category_name")).alias("promotion_name"),
        start.alias("start_date"), F.date_add(start, days).alias("end_date"),
        F.lit("PCT_OFF").alias("discount_type"),
        F.floor(F.lit(5) * F.pow(u, 3) + F.lit(5)).cast("decimal(10,2)").alias("discount_value"),
        F.lit(None).cast("string").alias("region"), F.lit(None).cast("bigint").alias("item_id"),
        F.lit(0).alias("conversions"))
    largest = promotions.agg(F.max("promotion_id")).first()[0] or 0
    numbered = consecutive_ids(rows, ["category_code"], largest + 1, "promotion_id")
    return promotions.unionByName(numbered.select(*promotions.columns))


# DuckDB statements of the same results, used by the tests as independent checks.
PRICED_LINES_SQL = f"""
WITH {CURRENT_VALID_SCANS_CTE},
l AS (SELECT c.scan_id, c.unit_qty AS q, c.unit_price AS p, CAST(c.scan_ts AS DATE) AS d,
             s.timezone AS rg, i.item_id AS it, i.category_code AS cc,
             CAST(c.unit_qty * c.unit_price AS DECIMAL(20,2)) AS list_amount
      FROM cur c JOIN stores s ON c.store_id = s.store_id JOIN item_master i ON c.item_upc = i.item_upc),
m AS (SELECT l.scan_id, pr.promotion_id, CAST(CASE pr.discount_type
          WHEN 'PCT_OFF' THEN round(l.q * l.p * (100 - pr.discount_value) / 100, 2)
          WHEN 'AMT_OFF' THEN l.q * greatest(l.p - pr.discount_value, 0)
          WHEN 'NEW_PRICE' THEN l.q * pr.discount_value
          WHEN 'BOGO' THEN ceil(l.q / 2) * l.p END AS DECIMAL(20,2)) AS amount
      FROM l JOIN promotions pr ON l.d BETWEEN pr.start_date AND pr.end_date
        AND (pr.region IS NULL OR pr.region = l.rg) AND (pr.category_code IS NULL OR pr.category_code = l.cc)
        AND (pr.item_id IS NULL OR pr.item_id = l.it)
      WHERE l.q > 0 AND l.p IS NOT NULL),
b AS (SELECT scan_id, arg_min(promotion_id, (amount, promotion_id)) AS promotion_id, min(amount) AS amount
      FROM m WHERE amount IS NOT NULL GROUP BY scan_id)
SELECT l.scan_id, CASE WHEN b.amount < l.list_amount THEN b.promotion_id END AS promotion_id, l.list_amount,
       CASE WHEN b.amount < l.list_amount THEN b.amount ELSE l.list_amount END AS net_amount
FROM l LEFT JOIN b ON l.scan_id = b.scan_id
"""

CONVERSIONS_SQL = f"""
WITH pl AS ({PRICED_LINES_SQL})
SELECT p.promotion_id, CAST(count(pl.scan_id) AS INTEGER) AS conversions
FROM promotions p LEFT JOIN pl ON pl.promotion_id = p.promotion_id GROUP BY p.promotion_id
"""

SEED_PROMOTIONS_SQL = """
WITH d AS (SELECT *, CAST(concat('0x', substr(md5(concat('{seed}', ':', CAST(category_code AS VARCHAR))), 1, 8)) AS BIGINT) / 4294967296.0 AS u1,
                  CAST(concat('0x', substr(md5(concat('{seed}:pct', ':', CAST(category_code AS VARCHAR))), 1, 8)) AS BIGINT) / 4294967296.0 AS u2
           FROM item_categories),
n AS (SELECT * FROM d WHERE u1 < {fraction}),
m AS (SELECT coalesce(max(promotion_id), 0) AS m FROM promotions)
SELECT * FROM promotions
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY category_code), 'Save on ' || category_name, DATE '{as_of}',
       CAST(DATE '{as_of}' + INTERVAL 7 DAY AS DATE), 'PCT_OFF', CAST(floor(5 * pow(u2, 3) + 5) AS DECIMAL(10,2)), NULL,
       category_code, NULL, 0
FROM n, m
"""
