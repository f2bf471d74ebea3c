"""Physical plans: dimensions broadcast, filters reach the scan, no per-row Python in reports."""

from tests.conftest import data_root
from tillwright.plans import maintenance, reports


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_broadcast_dimensions_without_python(spark):
    root = data_root("sf0.01")
    for job in (reports.bronze_top_categories, reports.monthly_sales, reports.hourly_sales_summary,
                reports.price_basis_variance, maintenance.traffic_vs_profile, maintenance.check_constraints):
        plan = _plan(job(spark, root))
        assert "SortMergeJoin" not in plan, job.__name__
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
    assert "BroadcastHashJoin" in _plan(reports.bronze_top_categories(spark, root))


def test_store_filter_reaches_the_scan(spark):
    root = data_root("sf0.01")
    df = reports.store_holiday_sales(spark, root, store_id=9506)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id,9506)]" in plan


def test_scan_reads_only_needed_columns(spark):
    root = data_root("sf0.01")
    plan = _plan(reports.last_scan_per_store(spark, root))
    assert "ReadSchema: struct<store_id:bigint,scan_datetime:string>" in plan
