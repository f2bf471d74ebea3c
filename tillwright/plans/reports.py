"""Report jobs over the lake tables under ``root``.

Parameters that a report needs from its caller (clock, store, bounds) are
keyword arguments with documented defaults so a scheduled run is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.scan_time import parse_scan_time as _parse_scan_time
from tillwright.operators import reports, scans as scan_ops
from tillwright.operators.sales import filter_items, sales_by_month, sales_detail
from tillwright.plans.inputs import sales_inputs
from tillwright.plans.tables import store_version
from tillwright.session import new_work_dir
from tillwright.sources.lake import read_table

# Default clock of repeatable report runs (UTC instant / store-local wall time).
DEFAULT_AS_OF = "2027-01-01 00:00:00"
DEFAULT_LOCAL_AS_OF = "2026-12-15 12:30:00"
HOLIDAY_START = "2026-12-01 00:00:00"
HOLIDAY_END = "2026-12-31 00:00:00"


def bronze_top_categories(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten categories with the highest scanned-price sales over current bronze scans."""
    t = sales_inputs(spark, root)
    return reports.top_categories(t.scans, t.stores, t.catalog, k)


def bronze_current_scans(spark: SparkSession, root: str) -> DataFrame:
    """The current bronze row of every scan id."""
    return scan_ops.current_scans(read_table(spark, root, "pos_scans"))


def hourly_sales_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly scanned-price sales per store and category, tagged ``H``."""
    t = sales_inputs(spark, root)
    return reports.hourly_summary(t.scans, t.stores, t.catalog, as_of)


def monthly_item_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly scanned-price sales per item, state and region."""
    t = sales_inputs(spark, root)
    return reports.monthly_item_sales(t.scans, t.stores, t.catalog)


def monthly_sales(spark: SparkSession, root: str, view: str | None = None) -> DataFrame:
    """The silver monthly table computed from bronze, optionally registered as a view."""
    t = sales_inputs(spark, root)
    monthly = sales_by_month(sales_detail(t.scans, t.stores, t.catalog))
    if view:
        monthly.createOrReplaceTempView(view)
    return monthly


def sales_by_month_view(spark: SparkSession, root: str) -> DataFrame:
    """The silver monthly table registered as the view ``sales_by_month``."""
    return monthly_sales(spark, root, view="sales_by_month")


def silver_region_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Catalog-price sales per region and category, largest first."""
    return reports.region_category_sales(monthly_sales(spark, root))


def region_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Catalog-price sales with one row per category and one column per timezone label of the stores."""
    labels = read_table(spark, root, "stores").select("timezone").where("timezone IS NOT NULL").distinct()
    return reports.sales_pivot(monthly_sales(spark, root), sorted(r[0] for r in labels.collect()))


def silver_top_month_categories(spark: SparkSession, root: str, per_month: bool = False) -> DataFrame:
    """First ten rows of category sales by month."""
    return reports.top_month_categories(monthly_sales(spark, root), 10, per_month)


def region_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Catalog-price revenue per region and category."""
    t = sales_inputs(spark, root)
    return reports.region_category_revenue(t.scans, t.stores, t.catalog)


def scaled_sales_features(spark: SparkSession, root: str, factor: float = 0.001) -> DataFrame:
    """Revenue per category and region as doubles, with a scaled copy."""
    return reports.scaled_sales_features(region_category_revenue(spark, root), factor)


def store_holiday_sales(spark: SparkSession, root: str, store_id=None,
                        start: str = HOLIDAY_START, end: str = HOLIDAY_END) -> DataFrame:
    """Scanned-price sales of a store (every store when ``store_id`` is None) within the bounds."""
    t = sales_inputs(spark, root)
    return reports.store_period_sales(t.scans, t.items, start, end, store_id)


def last_scan_per_store(spark: SparkSession, root: str) -> DataFrame:
    return reports.last_scan_per_store(read_table(spark, root, "pos_scans"))


def category_sales_by_item_id(spark: SparkSession, root: str) -> DataFrame:
    t = sales_inputs(spark, root)
    return reports.category_sales_by_item_id(t.scans, t.items, t.categories)


def price_basis_variance(spark: SparkSession, root: str) -> DataFrame:
    t = sales_inputs(spark, root)
    return reports.price_basis_variance(t.scans, t.stores, t.catalog)


def scan_count_by_timezone(spark: SparkSession, root: str) -> DataFrame:
    t = sales_inputs(spark, root)
    return reports.scan_count_by_timezone(read_table(spark, root, "scan_batches"), t.stores)


def stores_by_timezone(spark: SparkSession, root: str) -> DataFrame:
    return reports.stores_by_timezone(read_table(spark, root, "stores"))


def store_centroid(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_centroid(read_table(spark, root, "stores"))


def daily_category_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_LOCAL_AS_OF) -> DataFrame:
    t = sales_inputs(spark, root)
    return reports.daily_category_summary(t.scans, t.stores, t.catalog, as_of)


def store_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Catalog-price units and sales per store and local day."""
    t = sales_inputs(spark, root)
    return reports.store_daily_sales(t.scans, t.stores, t.catalog)


def void_rate_by_store(spark: SparkSession, root: str) -> DataFrame:
    return scan_ops.void_rate_by_store(read_table(spark, root, "pos_scans"))


def lookup_products(spark: SparkSession, root: str) -> DataFrame:
    t = sales_inputs(spark, root)
    return scan_ops.lookup_products(t.scans, t.items)


def parse_scan_time(spark: SparkSession, root: str) -> DataFrame:
    return (_parse_scan_time(read_table(spark, root, "pos_scans"))
            .select("scan_id", "scan_datetime", "scan_ts", "year", "month", "year_month",
                    "sales_day_hour"))


def filter_scannable_items(spark: SparkSession, root: str, max_id: int = 50000,
                           category_code=None) -> DataFrame:
    return filter_items(read_table(spark, root, "item_master"), max_id, category_code)


def items_categories(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Items joined to their categories, stored as a silver table."""
    from tillwright.plans.silver import ITEMS_CATEGORIES, table_path
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    t = sales_inputs(spark, root)
    return store_version(t.catalog, table_path(warehouse, "items_categories"), ITEMS_CATEGORIES)
