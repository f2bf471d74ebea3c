"""File layout of the landed scans: few files in order of store and time, so that a lookup reads only those it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright import schemas
from tillwright.plans.tables import read_stored, store_version, table_in
from tillwright.session import new_work_dir
from tillwright.sources.lake import read_table

ROWS_PER_FILE = 4_000_000      # about 150 MB of scans
SCAN_ORDER = ["store_id", "scan_datetime", "scan_id"]


def cluster_scans(scans: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Store ``scans`` as the next version of the table at ``path``, ordered by store and time across all its files.

    Each file holds one range of the order, so its Parquet statistics rule it out for other stores and times. Ranges are
    cut by rows: small stores share a file and a busy store fills several. Rows of equal store and time may be cut too.
    """
    files = max(1, -(-scans.count() // rows_per_file))
    return store_version(scans.repartitionByRange(files, *SCAN_ORDER).sortWithinPartitions(*SCAN_ORDER), path, schemas.POS_SCANS)


def store_files(stored: DataFrame) -> DataFrame:
    """Rows, first and last time (as text) and number of files of each store in a stored table of scans."""
    time = F.col("scan_datetime")
    parts = stored.groupBy("store_id", F.col("_metadata.file_path").alias("file")) \
        .agg(F.count("*").alias("rows"), F.min(time).alias("first_scan"), F.max(time).alias("last_scan"))
    return parts.groupBy("store_id").agg(F.sum("rows").alias("rows"), F.min("first_scan").alias("first_scan"),
                                         F.max("last_scan").alias("last_scan"), F.count("*").cast("int").alias("files"))


def cluster_scans_table(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the landed scans, or their last stored version, in clustered order and report each store's files."""
    path = table_in(warehouse or new_work_dir(spark, "warehouse"), "bronze", "pos_scans")
    return store_files(cluster_scans(read_stored(spark, path, read_table(spark, root, "pos_scans")), path))


# DuckDB statement of the report on a table that fits in one file, used by the tests as an independent check.
STORE_FILES_SQL = """
SELECT store_id, count(*) AS rows, min(scan_datetime) AS first_scan, max(scan_datetime) AS last_scan, 1 AS files
FROM pos_scans GROUP BY store_id
"""
