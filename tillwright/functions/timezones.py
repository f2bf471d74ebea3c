"""Store time zones: labels from zone names and fixed offsets from labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard-offset label of each US zone name a store can carry (exact names).
ZONE_LABELS = {
    "America/New_York": "EST (GMT-05)",
    "America/Detroit": "EST (GMT-05)",
    "America/Kentucky/Louisville": "EST (GMT-05)",
    "America/Kentucky/Monticello": "EST (GMT-05)",
    "America/Indiana/Indianapolis": "EST (GMT-05)",
    "America/Indiana/Vincennes": "EST (GMT-05)",
    "America/Indiana/Winamac": "EST (GMT-05)",
    "America/Indiana/Marengo": "EST (GMT-05)",
    "America/Indiana/Petersburg": "EST (GMT-05)",
    "America/Indiana/Vevay": "EST (GMT-05)",
    "America/Chicago": "CST (GMT-06)",
    "America/Indiana/Tell_City": "CST (GMT-06)",
    "America/Indiana/Knox": "CST (GMT-06)",
    "America/Menominee": "CST (GMT-06)",
    "America/North_Dakota/Center": "CST (GMT-06)",
    "America/North_Dakota/New_Salem": "CST (GMT-06)",
    "America/North_Dakota/Beulah": "CST (GMT-06)",
    "America/Denver": "MST (GMT-07)",
    "America/Boise": "MST (GMT-07)",
    "America/Phoenix": "MST (GMT-07)",
    "America/Los_Angeles": "PST (GMT-08)",
    "America/Anchorage": "AKST (GMT-09)",
    "America/Juneau": "AKST (GMT-09)",
    "America/Sitka": "AKST (GMT-09)",
    "America/Metlakatla": "AKST (GMT-09)",
    "America/Yakutat": "AKST (GMT-09)",
    "America/Nome": "AKST (GMT-09)",
    "America/Adak": "HST (GMT-10)",
    "Pacific/Honolulu": "HST (GMT-10)",
}

OFFSET_PATTERN = r"GMT([+-][0-9]{2})"


def zone_label(zone) -> Column:
    """The label of a zone name; NULL for other names, other case or NULL."""
    c = F.col(zone) if isinstance(zone, str) else zone
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(ZONE_LABELS.items())])
    return F.when(c.isNotNull(), F.try_element_at(mapping, c))


def normalize_store_timezones(stores: DataFrame) -> DataFrame:
    """Each store with its zone name and the derived standard-offset label."""
    return stores.select("store_id", "region", zone_label("region").alias("timezone_label"))


def offset_hours(label) -> Column:
    """Signed hour offset after ``GMT`` in a label, or NULL when there is none."""
    c = F.col(label) if isinstance(label, str) else label
    return F.regexp_extract(c, OFFSET_PATTERN, 1).try_cast("int")


def utc_to_local(instant, offset) -> Column:
    """A UTC instant shifted by a fixed hour offset, as a wall-clock TIMESTAMP_NTZ."""
    i = F.col(instant) if isinstance(instant, str) else instant
    o = F.col(offset) if isinstance(offset, str) else offset
    return F.timestamp_add("HOUR", o, i.cast("timestamp_ntz"))


def local_to_epoch_seconds(local, offset) -> Column:
    """Seconds since the epoch of a wall time at a fixed hour offset."""
    t = F.col(local) if isinstance(local, str) else local
    o = F.col(offset) if isinstance(offset, str) else offset
    return F.unix_seconds(t.cast("timestamp")) - o.cast("long") * F.lit(3600)


def store_local_time(scans: DataFrame, stores: DataFrame) -> DataFrame:
    """Arrival instants of scans as store-local wall time; no usable offset means 0."""
    st = stores.select("store_id", offset_hours("timezone").alias("_off"))
    return (scans.join(st, "store_id", "left")
            .withColumn("offset_hours", F.coalesce(F.col("_off"), F.lit(0)))
            .select("scan_id", "store_id", "arrival_ts", "offset_hours",
                    utc_to_local("arrival_ts", "offset_hours").alias("arrival_local")))


# DuckDB statements of the same results, used by the tests as independent checks.
NORMALIZE_STORE_TIMEZONES_SQL = (
    "SELECT store_id, region, CASE region "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ZONE_LABELS.items())
    + " END AS timezone_label FROM stores")

STORE_LOCAL_TIME_SQL = """
WITH o AS (SELECT store_id, TRY_CAST(nullif(regexp_extract(timezone, 'GMT([+-][0-9]{2})', 1), '') AS INTEGER) AS off
           FROM stores)
SELECT s.scan_id, s.store_id, s.arrival_ts, coalesce(o.off, 0) AS offset_hours,
       (s.arrival_ts AT TIME ZONE 'UTC') + to_hours(coalesce(o.off, 0)) AS arrival_local
FROM pos_scans s LEFT JOIN o ON s.store_id = o.store_id
"""
