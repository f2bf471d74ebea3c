"""Dimension handling: broadcast a side only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension shipped whole to every task.  Stores (about 1,000 rows),
# items (about 32,000) and categories (35) sit far below both limits; a table
# above them is left to Spark's own join selection (sort-merge, or a
# broadcast chosen by adaptive execution from measured sizes).
DIMENSION_MAX_ROWS = 2_000_000
DIMENSION_MAX_BYTES = 256 * 1024 * 1024

# Outcome of earlier checks, by plan and input files: a dimension read from
# the same files through the same plan has the same size.
_checked: dict[tuple, bool] = {}

# Bytes assumed per value when estimating a row's width (text and nested values are guesses).
_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
          T.LongType: 8, T.DoubleType: 8, T.FloatType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
          T.DecimalType: 16, T.StringType: 48}


def row_width(schema: T.StructType) -> int:
    """Estimated bytes per row of ``schema`` in a broadcast relation."""
    return 16 + sum(_WIDTH.get(type(f.dataType), 128) for f in schema.fields)


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS,
                      max_bytes: int = DIMENSION_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if its row count and estimated size are within bounds.

    The check reads at most the row limit plus one row, so it stays cheap even
    when a supposed dimension turns out to be large, and its outcome is
    remembered for the same plan over the same files.
    """
    limit = min(max_rows, max_bytes // row_width(df.schema))
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), limit)
    small = _checked.get(key)
    if small is None:
        small = df.limit(limit + 1).count() <= limit
        _checked[key] = small
    return F.broadcast(df) if small else df
