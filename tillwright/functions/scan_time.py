"""Store-local scan times.

Scan times arrive as text in store-local wall time.  Only the exact form
``yyyy-MM-dd HH:mm:ss`` is a valid time; ISO ``T`` forms, other orders,
fractions, bare dates and empty text are treated as missing.  The parts are
read by position once the shape is checked, so the parse is independent of
the session time zone and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCAN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SCAN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_scan_time(text) -> Column:
    """True when the text has exactly the scan-time shape."""
    return _col(text).rlike(SCAN_TIME_PATTERN)


def _part(text: Column, start: int, length: int) -> Column:
    return text.substr(start, length).cast("int")


def local_time(text) -> Column:
    """Parse scan-time text to TIMESTAMP_NTZ; NULL for any other form or an impossible date."""
    t = _col(text)
    return F.when(is_scan_time(t), F.try_make_timestamp_ntz(
        _part(t, 1, 4), _part(t, 6, 2), _part(t, 9, 2),
        _part(t, 12, 2), _part(t, 15, 2), t.substr(18, 2).cast("decimal(8,6)")))


def hour_start(ts) -> Column:
    """The wall-clock hour containing a TIMESTAMP_NTZ."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def minute_start(ts) -> Column:
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))


def day_start(ts) -> Column:
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def month_start(ts) -> Column:
    """The first instant of the month of a TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def parse_scan_time(scans: DataFrame, column: str = "scan_datetime") -> DataFrame:
    """Add the parsed time and the calendar parts every sales report groups by.

    Adds ``scan_ts`` (NULL for malformed text), ``year``, ``month``,
    ``year_month`` (first instant of the month) and ``sales_day_hour``.
    """
    ts = local_time(column)
    return (scans.withColumn("scan_ts", ts)
            .withColumn("year", F.year("scan_ts"))
            .withColumn("month", F.month("scan_ts"))
            .withColumn("year_month", month_start("scan_ts"))
            .withColumn("sales_day_hour", hour_start("scan_ts")))


# DuckDB statement of the same parse, used by the tests as an independent check.
PARSE_SCAN_TIME_SQL = """
WITH p AS (
  SELECT scan_id, scan_datetime,
         CASE WHEN regexp_full_match(scan_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(scan_datetime, '%Y-%m-%d %H:%M:%S') END AS scan_ts
  FROM pos_scans)
SELECT scan_id, scan_datetime, scan_ts,
       CAST(year(scan_ts) AS INTEGER) AS year, CAST(month(scan_ts) AS INTEGER) AS month,
       date_trunc('month', scan_ts)::TIMESTAMP AS year_month,
       date_trunc('hour', scan_ts)::TIMESTAMP AS sales_day_hour
FROM p
"""
