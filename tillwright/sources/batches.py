"""Lane batches: nested uploads of several scans from one store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_batches(batches: DataFrame) -> DataFrame:
    """One row per scan element with ``batch_``-prefixed columns.

    NULL and empty arrays yield no rows; re-sent batches yield their elements
    again; NULL fields inside elements stay NULL.
    """
    return (batches.select("batch_id", F.col("store_id").alias("batch_store_id"),
                           F.explode("scans").alias("s"))
            .select("batch_id", "batch_store_id",
                    F.col("s.scan_datetime").alias("batch_scan_datetime"),
                    F.col("s.item_upc").alias("batch_item_upc"),
                    F.col("s.unit_qty").alias("batch_unit_qty"),
                    F.col("s.scan_id").alias("batch_scan_id"),
                    F.col("s.unit_price").alias("batch_unit_price")))


FLATTEN_BATCHES_SQL = """
SELECT batch_id, store_id AS batch_store_id, s.scan_datetime AS batch_scan_datetime,
       s.item_upc AS batch_item_upc, s.unit_qty AS batch_unit_qty, s.scan_id AS batch_scan_id,
       s.unit_price AS batch_unit_price
FROM (SELECT batch_id, store_id, unnest(scans) AS s FROM scan_batches WHERE scans IS NOT NULL)
"""
