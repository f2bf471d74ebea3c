"""Repeatable sampling of table rows.

Draws come from an MD5 hash of the seed and a row key (or draw number), so
the same seed returns the same rows however the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.ids import stored_ranges, uniform_draw
from tillwright.operators.dims import bounded_broadcast


def sample_rows(df: DataFrame, key: str, n: int, seed, where=None) -> DataFrame:
    """Up to ``n`` distinct rows uniformly at random without replacement.

    Every row gets an independent uniform key from the seed and its ``key``;
    the ``n`` smallest keys form the sample, so every subset of that size is
    equally likely.  The limit is the sampling itself.
    """
    rows = df if where is None else df.where(where)
    draw = uniform_draw(seed, key)
    return rows.orderBy(draw, F.col(key)).limit(n)


def _hash_int(seed, column: str) -> F.Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.col(column).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(20,0)")


def weighted_sample(spark: SparkSession, df: DataFrame, key: str, weight: str, n: int, seed,
                    buckets: int = 4096) -> DataFrame:
    """``n`` draws with replacement, each row drawn with probability weight / total.

    Rows with a NULL or non-positive weight are never drawn.  Each row owns
    the interval ``[start, start + weight)`` of the running weight in key
    order; draw ``d`` takes the row whose interval holds a point hashed from
    the seed and ``d``.  Intervals are cut into equal-width buckets so the
    lookup is an equi-join on the bucket: a very heavy row spans many buckets
    and is split across them instead of forming one hot key.
    """
    w = F.col(weight).cast("long")
    rows = df.select(F.col(key).alias("_key"), w.alias("_w")).where(F.col("_w") > 0)
    # Running weight in key order: range-partitioned sums plus the totals of earlier ranges.
    ranged = stored_ranges(rows, ["_key"])
    local = ranged.withColumn("_cum", F.sum("_w").over(
        Window.partitionBy("_part").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)))
    sizes = ranged.groupBy("_part").agg(F.sum("_w").alias("_s"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_s").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    total = sizes.agg(F.sum("_s")).first()[0]
    if not total:
        return spark.createDataFrame([], "draw int, " + f"{key} {df.schema[key].dataType.simpleString()}")
    width = -(-total // buckets)
    intervals = (local.join(F.broadcast(offsets.select("_part", "_off")), "_part")
                 .select("_key", (F.col("_off") + F.col("_cum") - F.col("_w")).alias("_lo"),
                         (F.col("_off") + F.col("_cum")).alias("_hi")))
    spread = intervals.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / width), F.floor((F.col("_hi") - 1) / width))))
    draws = (spark.range(1, n + 1).select(F.col("id").cast("int").alias("draw"))
             .withColumn("_r", (_hash_int(seed, "draw") % F.lit(total)).cast("long"))
             .withColumn("_bucket", F.floor(F.col("_r") / width)))
    hit = draws.join(bounded_broadcast(spread), "_bucket") \
        .where((F.col("_lo") <= F.col("_r")) & (F.col("_r") < F.col("_hi")))
    return hit.select("draw", F.col("_key").alias(key))
