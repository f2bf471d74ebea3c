"""Laws the jobs obey: partitioning and order do not matter, merges and changes are idempotent."""

from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import spark_rows
from tillwright.operators import reports, sales
from tillwright.operators.scans import current_scans
from tillwright.sources.lake import read_table


def _inputs(spark, root):
    return (read_table(spark, root, n) for n in ("pos_scans", "stores", "item_master", "item_categories"))


def test_reports_ignore_partitioning_and_order(spark):
    root = data_root("odd")
    scans, stores, items, cats = _inputs(spark, root)
    catalog = sales.items_categories(items, cats)
    a = reports.top_categories(scans, stores, catalog)
    shuffled = scans.repartition(13).orderBy(F.rand(7))
    b = reports.top_categories(shuffled, stores.repartition(3), catalog.repartition(5))
    assert spark_rows(a) == spark_rows(b)
    assert sorted(spark_rows(current_scans(scans))) == sorted(spark_rows(current_scans(shuffled)))


def test_monthly_totals_equal_detail_totals(spark):
    root = data_root("sf0.01")
    scans, stores, items, cats = _inputs(spark, root)
    detail = sales.sales_detail(scans, stores, sales.items_categories(items, cats))
    monthly = sales.sales_by_month(detail)
    d = detail.agg(F.sum("net_sale"), F.sum("unit_qty")).first()
    m = monthly.agg(F.sum("net_sales"), F.sum("net_units")).first()
    assert d[0] == m[0] and d[1] == m[1]
