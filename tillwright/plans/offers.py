"""Promotion, sampling and forecasting jobs over the lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import forecast, promotions, sampling
from tillwright.operators.changes import append_rows
from tillwright.operators.dims import bounded_broadcast
from tillwright import schemas
from tillwright.plans.inputs import sales_inputs
from tillwright.plans.tables import read_stored, store_version, table_in
from tillwright.session import new_work_dir
from tillwright.sources.lake import read_table

# Parameters of the registered runs.
SEED = 42
SEED_AS_OF = "2026-12-01"
SAMPLE_SIZE = 100
DRAWS = 1000


def apply_promotions(spark: SparkSession, root: str) -> DataFrame:
    t = sales_inputs(spark, root)
    return promotions.priced_lines(t.scans, t.stores, t.items, read_table(spark, root, "promotions"))


def promotion_conversions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Recount the lines each promotion wins and store the promotions with the fresh counters."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    path = table_in(warehouse, "offers", "promotions")
    promos = read_stored(spark, path, read_table(spark, root, "promotions"))
    t = sales_inputs(spark, root)
    counts = promotions.promotion_conversions(promotions.priced_lines(t.scans, t.stores, t.items, promos), promos)
    stored = store_version(promotions.refresh_conversions(promos, counts), path, schemas.PROMOTIONS)
    return stored.select("promotion_id", "conversions")


def seed_promotions(spark: SparkSession, root: str, as_of: str = SEED_AS_OF, seed=SEED,
                    fraction: float = 0.3, warehouse: str | None = None) -> DataFrame:
    """Append seeded week-long offers to the promotions table and return the stored table."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    path = table_in(warehouse, "offers", "promotions")
    promos = read_stored(spark, path, read_table(spark, root, "promotions"))
    table = promotions.seed_promotions(read_table(spark, root, "item_categories"), promos, as_of, seed, fraction)
    return store_version(table, path, schemas.PROMOTIONS)


def insert_promotions(spark: SparkSession, root: str, rows: DataFrame, order: str | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """Append given promotions to the stored table and return it.

    Columns that ``rows`` lacks get the table's defaults (no conversions, everything else NULL); ids that it lacks are
    the next serial numbers, in the order of the column ``order``.
    """
    path = table_in(warehouse or new_work_dir(spark, "warehouse"), "offers", "promotions")
    promos = read_stored(spark, path, read_table(spark, root, "promotions"))
    typed = [F.col(f.name).cast(f.dataType) for f in schemas.PROMOTIONS.fields if f.name in rows.columns]
    given = rows.select(*typed, *([order] if order else []))
    return store_version(append_rows(promos, given, "promotion_id", {"conversions": 0}, order), path, schemas.PROMOTIONS)


def sample_items(spark: SparkSession, root: str, n: int = SAMPLE_SIZE, seed=SEED,
                 category_code=None) -> DataFrame:
    items = read_table(spark, root, "item_master")
    where = None if category_code is None else (items["category_code"] == category_code)
    return sampling.sample_rows(items, "item_id", n, seed, where)


def weighted_sample_items(spark: SparkSession, root: str, n: int = DRAWS, seed=SEED) -> DataFrame:
    items = read_table(spark, root, "item_master")
    return sampling.weighted_sample(spark, items, "item_id", "_frequency", n, seed)


def sales_forecast_model(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Forecast daily catalog-price sales per category and region for the next ``horizon`` days."""
    t = sales_inputs(spark, root)
    daily = forecast.daily_sales(t.scans, t.stores, bounded_broadcast(t.catalog)).cache()
    return forecast.sales_forecast(daily, horizon)
