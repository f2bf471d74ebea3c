"""Source and sink jobs over the lake tables: messages, batches, exports and registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright import schemas
from tillwright.operators.scans import current_scans
from tillwright.session import new_work_dir
from tillwright.sources import batches, files, lake, messages

PUBLISHED = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def register_lake_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Register every lake table under its file name and list each with its row count."""
    return lake.register_tables(spark, root, fmt=fmt)


def decode_scan_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.decode_scans(lake.read_table(spark, root, "scan_messages"))


def encode_scan_records(spark: SparkSession, root: str) -> DataFrame:
    return messages.encode_scans(current_scans(lake.read_table(spark, root, "pos_scans")))


def publish_scan_messages(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Publish one keyed message per current scan and return what the sink holds."""
    sink = sink or new_work_dir(spark, "scan-topic")
    encoded = encode_scan_records(spark, root).select(F.col("scan_id").alias("key"), "value")
    messages.publish(encoded, sink)
    return spark.read.schema(PUBLISHED).json(sink)


def flatten_scan_batches(spark: SparkSession, root: str) -> DataFrame:
    return batches.flatten_batches(lake.read_table(spark, root, "scan_batches"))


def export_stores_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export stores as CSV with a header and return the files read back with the stores schema."""
    out = out or new_work_dir(spark, "stores-csv")
    files.write_csv(lake.read_table(spark, root, "stores"), out)
    good, _ = files.load_csv(spark, out, schemas.STORES)
    return good


def write_ledger_ndjson(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the landed ledger as JSON lines (at most 50,000 per file) and read it back."""
    out = out or new_work_dir(spark, "ledger-json")
    trx = lake.read_table(spark, root, "inventory_trx")
    if not files.write_ndjson(trx, out):
        return spark.createDataFrame([], schemas.INVENTORY_TRX)
    return files.read_ndjson(spark, out, schemas.INVENTORY_TRX)


# DuckDB statements of the same results, used by the tests as independent checks.
REGISTER_LAKE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in schemas.TABLES)

ENCODED_SCAN_KEYS_SQL = "SELECT DISTINCT scan_id FROM pos_scans"
