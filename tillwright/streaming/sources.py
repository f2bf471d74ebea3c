"""Streaming sources: the scan topic, from a broker or from landed text files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Records taken per micro-batch, matching the store consumers' poll size.


def read_scan_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                     options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to the scan topic and return a stream with a text ``value`` column.

    With Kafka the subscription starts at the latest offset when the
    checkpoint holds none; ``maxOffsetsPerTrigger`` in ``options`` bounds a
    trigger's records.  With a text folder each line is one message and new files are picked up once.
    """
    opts = dict(options or {})
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts.setdefault("subscribe", "retail_scans")
        opts.setdefault("startingOffsets", "latest")
        stream = reader.options(**opts).load()
        return stream.select(F.col("offset").alias("msg_offset"), "topic",
                             F.col("partition").alias("topic_partition"), F.col("timestamp").alias("msg_ts"),
                             F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string"))
    opts.setdefault("maxFilesPerTrigger", "1")
    stream = reader.options(**opts).load(path)
    # Text files carry no offsets; a hash of file and line stands in (identical lines share it).
    offset = F.xxhash64(F.col("_metadata.file_path"), F.col("value"))
    return stream.select(offset.alias("msg_offset"), F.lit(path).alias("topic"),
                         F.lit(0).alias("topic_partition"), F.current_timestamp().alias("msg_ts"),
                         F.lit(None).cast("string").alias("msg_key"), F.col("value"))
