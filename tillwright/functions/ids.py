"""Repeatable ids and draws.

Random choices are drawn from a hash of a seed and a row key, never from
``rand()``, so they do not depend on partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.session import new_work_dir


def uniform_draw(seed, *keys) -> Column:
    """A value in [0, 1) from the MD5 of the seed and the keys."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") if isinstance(k, str) else k
                                                 for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def stable_id(*parts) -> Column:
    """An id that repeats whenever the same parts are given again."""
    return F.md5(F.concat_ws(":", *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string")
                                    for p in parts]))


def assign_ids(df: DataFrame, columns, name: str = "id") -> DataFrame:
    """Give each row an id derived from its unique key ``columns``, so retries repeat it."""
    return df.withColumn(name, stable_id(*columns))


def stored_ranges(df: DataFrame, order_cols, partitions: int | None = None) -> DataFrame:
    """``df`` with the number of each row's range in the given order, as ``_part``.

    The rows are written to the work folder once: Spark samples new range limits
    each time it partitions rows, so what is derived from the ranges must share them.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "ordered-ranges")
    df.repartitionByRange(partitions or spark.sparkContext.defaultParallelism, *order_cols) \
        .withColumn("_part", F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def consecutive_ids(df: DataFrame, order_cols, start: Column | int, name: str = "id",
                    partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in the order of ``order_cols``.

    Rows are range-partitioned by the order, numbered inside each range, and
    shifted by the sizes of the ranges before them, so no step gathers the
    rows into one task; only one small count per range is combined.
    """
    order_cols = list(order_cols)
    ranged = stored_ranges(df, order_cols, partitions)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (start_col + F.col("_offset") + F.col("_local") - 1).cast("bigint"))
            .drop("_part", "_local", "_offset"))
