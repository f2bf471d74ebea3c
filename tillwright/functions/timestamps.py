"""Processing-time stamps cut to a granularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Granularities a stamp can be cut to; any other value means millisecond.
GRANULARITIES = ("millisecond", "second", "minute", "hour", "day", "week", "month", "quarter",
                 "year")


def stamp(granularity: str = "millisecond", as_of=None) -> Column:
    """``as_of`` (or the current time) cut to the start of its period, as a TIMESTAMP.

    Names are matched exactly, so ``HOUR`` falls back to millisecond; weeks
    start on Monday.
    """
    unit = granularity if granularity in GRANULARITIES else "millisecond"
    now = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return F.date_trunc(unit, now)


def add_timestamp(df: DataFrame, column: str = "_timestamp", granularity: str = "millisecond",
                  as_of=None) -> DataFrame:
    """Stamp every row with the processing time cut to ``granularity``."""
    return df.withColumn(column, stamp(granularity, as_of))
