"""Sales reports match independent DuckDB statements over the retail tables."""

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, fill
from tillwright.functions.scan_time import PARSE_SCAN_TIME_SQL
from tillwright.operators import reports as R
from tillwright.operators import sales as S
from tillwright.operators import scans as C
from tillwright.plans import reports as P

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", ROOTS)
@pytest.mark.parametrize("job,sql,ordered", [
    (P.bronze_top_categories, R.TOP_CATEGORIES_SQL, True),
    (P.bronze_current_scans, C.CURRENT_SCANS_SQL, False),
    (P.items_categories, S.ITEMS_CATEGORIES_SQL, False),
    (P.monthly_sales, S.SALES_BY_MONTH_SQL, False),
    (P.monthly_item_sales, R.MONTHLY_ITEM_SALES_SQL, False),
    (P.silver_region_category_sales, R.REGION_CATEGORY_SALES_SQL, False),
    (P.silver_top_month_categories, R.TOP_MONTH_CATEGORIES_SQL, True),
    (P.region_category_revenue, R.REGION_CATEGORY_REVENUE_SQL, False),
    (P.scaled_sales_features, R.SCALED_SALES_FEATURES_SQL, False),
    (P.last_scan_per_store, R.LAST_SCAN_PER_STORE_SQL, False),
    (P.category_sales_by_item_id, R.CATEGORY_SALES_BY_ITEM_ID_SQL, False),
    (P.price_basis_variance, R.PRICE_BASIS_VARIANCE_SQL, False),
    (P.scan_count_by_timezone, R.SCAN_COUNT_BY_TIMEZONE_SQL, False),
    (P.stores_by_timezone, R.STORES_BY_TIMEZONE_SQL, False),
    (P.store_centroid, R.STORE_CENTROID_SQL, False),
    (P.void_rate_by_store, C.VOID_RATE_BY_STORE_SQL, False),
    (P.lookup_products, C.LOOKUP_PRODUCTS_SQL, False),
    (P.parse_scan_time, PARSE_SCAN_TIME_SQL, False),
    (P.filter_scannable_items, S.FILTER_ITEMS_SQL, False),
    (P.store_daily_sales, R.STORE_DAILY_SALES_SQL, False),
])
def test_report_matches_sql(spark, sf, job, sql, ordered):
    root = data_root(sf)
    assert_same_rows(job(spark, root), root, sql, ordered)


@pytest.mark.parametrize("sf", ROOTS)
def test_hourly_summary(spark, sf):
    root = data_root(sf)
    df = P.hourly_sales_summary(spark, root, as_of=P.DEFAULT_AS_OF)
    assert_same_rows(df, root, fill(R.HOURLY_SUMMARY_SQL, as_of=P.DEFAULT_AS_OF), ordered=False)


@pytest.mark.parametrize("sf", ROOTS)
def test_store_period_sales(spark, sf):
    root = data_root(sf)
    df = P.store_holiday_sales(spark, root)
    sql = fill(R.STORE_PERIOD_SALES_SQL, start=P.HOLIDAY_START, end=P.HOLIDAY_END)
    assert_same_rows(df, root, sql)


@pytest.mark.parametrize("sf", ROOTS)
def test_daily_category_summary(spark, sf):
    root = data_root(sf)
    df = P.daily_category_summary(spark, root, as_of=P.DEFAULT_LOCAL_AS_OF)
    assert_same_rows(df, root, fill(R.DAILY_CATEGORY_SUMMARY_SQL, as_of=P.DEFAULT_LOCAL_AS_OF))
