"""A join that stays parallel when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 2000               # fewer keys than this can each hold over one row in SHARE


def join_distinct(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``table``, which holds each value of ``key`` once.

    Keys with over one row in ``SHARE`` are fewer than ``SHARE``, whatever the table's size, so their entries are
    broadcast. All other keys are too small to burden a task and are shuffled. ``rows`` are read three times, so
    they should be stored. Rows with a NULL key find no entry.
    """
    sizes = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    hot = F.broadcast(sizes.where(F.col("count") > rows.count() / SHARE).select(key))
    entries = F.broadcast(table.join(hot, key, "left_semi"))
    return rows.join(hot, key, "left_semi").join(entries, key, "left") \
        .unionByName(rows.join(hot, key, "left_anti").join(table, key, "left"))
