"""How fast stock turns over: units sold against the average stock of a period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.dims import bounded_broadcast
from tillwright.operators.inventory import KEY, RESTOCK, SALE, TRANSFER_IN


def inventory_turnover(trx: DataFrame, items: DataFrame, first: date, last: date) -> DataFrame:
    """Units sold, average closing stock and their ratio, per store and item with an entry up to ``last``.

    An entry moves the closing stock of its own day and of every later one, so it adds its quantity times the days of the
    period that it reaches. One sum per key gives the average over all days, without a row for each day or an order of
    entries. Equal rows count once, and an entry with a tombstone doesn't count. Items that are unknown or have no lot
    have no average; an average of 0 or less has no turnover.
    """
    days = (last - first).days + 1
    until = trx.where(F.col("inv_date") <= F.lit(last)).distinct()
    live = until.join(trx.where("is_deleted").select("trx_id").distinct(), "trx_id", "left_anti")
    quantity, kind = F.col("unit_qty").cast("long"), F.col("trx_type")
    moved = F.when(kind.isin(RESTOCK, TRANSFER_IN), quantity).when(kind == SALE, -quantity).otherwise(0)
    reached = F.datediff(F.lit(last), F.greatest("inv_date", F.lit(first))) + 1
    sums = live.groupBy(*KEY).agg(
        F.sum(F.when((kind == SALE) & (F.col("inv_date") >= F.lit(first)), quantity).otherwise(0)).alias("units_sold"),
        F.sum(moved * reached).alias("_moved"))
    lots = items.select("item_id", F.when(F.col("repl_qty") == 1, 6).otherwise(F.col("repl_qty")).alias("_opening"))
    average = F.col("average_stock")
    return sums.join(bounded_broadcast(lots), "item_id", "left") \
        .withColumn("average_stock", F.col("_opening") + F.col("_moved") / F.lit(days)) \
        .select(*KEY, "units_sold", "average_stock", F.when(average > 0, F.col("units_sold") / average).alias("turnover"))


# DuckDB statement of the same result, day by day, used by the tests as an independent check.
INVENTORY_TURNOVER_SQL = """
WITH live AS (SELECT DISTINCT * FROM inventory_trx WHERE inv_date <= DATE '{last}'
              AND trx_id NOT IN (SELECT trx_id FROM inventory_trx WHERE is_deleted)),
k AS (SELECT store_id, item_id,
             CAST(coalesce(sum(unit_qty) FILTER (trx_type = 'Sale' AND inv_date >= DATE '{first}'), 0) AS BIGINT) AS units_sold
      FROM live GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS DATE) AS day),
closing AS (SELECT k.store_id, k.item_id, day,
                   coalesce(sum(CASE WHEN trx_type IN ('Restock', 'TransferIn') THEN unit_qty
                                     WHEN trx_type = 'Sale' THEN -unit_qty END), 0) AS moved
            FROM k CROSS JOIN days LEFT JOIN live l ON l.store_id = k.store_id AND l.item_id = k.item_id AND inv_date <= day
            GROUP BY ALL),
a AS (SELECT c.store_id, c.item_id, avg(CASE WHEN repl_qty = 1 THEN 6 ELSE repl_qty END + moved) AS average_stock
      FROM closing c LEFT JOIN item_master i ON c.item_id = i.item_id GROUP BY ALL)
SELECT store_id, item_id, units_sold, average_stock,
       CASE WHEN average_stock > 0 THEN units_sold / average_stock END AS turnover
FROM k JOIN a USING (store_id, item_id)
"""
