"""Loading the retail lake tables for a job, with the dimensions size-checked."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.dims import bounded_broadcast
from tillwright.operators.sales import items_categories
from tillwright.sources.lake import read_table


@dataclass
class SalesInputs:
    """Bronze scans with the three dimensions the sales reports join."""

    scans: DataFrame
    stores: DataFrame
    items: DataFrame
    categories: DataFrame
    catalog: DataFrame


def sales_inputs(spark: SparkSession, root: str) -> SalesInputs:
    """Scans plus stores, items, categories and their join, each broadcast after a size check."""
    stores = bounded_broadcast(read_table(spark, root, "stores"))
    items = read_table(spark, root, "item_master")
    categories = read_table(spark, root, "item_categories")
    catalog = bounded_broadcast(items_categories(items, categories))
    return SalesInputs(read_table(spark, root, "pos_scans"), stores, bounded_broadcast(items),
                       categories, catalog)
