"""Small hand-worked cases with rows built by the tests."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tillwright import schemas
from tillwright.functions import strings as S
from tillwright.functions.timestamps import add_timestamp
from tillwright.functions.timezones import store_local_time
from tillwright.functions.transforms import TransformConfigError, apply_transforms
from tillwright.operators import reports, sales
from tillwright.operators.scans import current_scans

D = decimal.Decimal


def _stores(spark):
    return spark.createDataFrame([(1, "1 Main St", "Town", "CA", "90001", -118.0, 34.0, "PST (GMT-08)",
                                   "America/Los_Angeles")], schemas.STORES)


def _scans(spark, rows):
    return spark.createDataFrame(rows, schemas.POS_SCANS)


def test_price_basis(spark):
    scans = _scans(spark, [("s1", 1, "2024-12-02 10:00:00", "u1", 2, D("3.00"), dt.datetime(2024, 12, 2, 18))])
    catalog = spark.createDataFrame([(7, "u1", 100, "Snacks", D("3.50"))],
                                    "item_id long, item_upc string, category_code long, category_name string, "
                                    "item_price decimal(10,2)")
    cat = sales.sales_detail(scans, _stores(spark), catalog).first()
    scan = sales.sales_detail(scans, _stores(spark), catalog, price_basis="scan").first()
    assert (cat.unit_price, cat.net_sale) == (D("3.50"), D("7.00"))
    assert (scan.unit_price, scan.net_sale) == (D("3.00"), D("6.00"))


def test_void_wins_in_either_order(spark):
    t = dt.datetime(2024, 12, 2, 18)
    for first, second in ((2, 0), (0, 2)):
        rows = [("s1", 1, "2024-12-02 10:00:00", "u1", first, D("1.00"), t),
                ("s1", 1, "2024-12-02 10:00:00", "u1", second, D("1.00"), t + dt.timedelta(minutes=2))]
        out = current_scans(_scans(spark, rows)).collect()
        assert [(r.unit_qty, r.voided) for r in out] == [(0, True)]


def test_top_ten_fills_from_the_first_month(spark):
    rows = [(dt.datetime(2026, m, 1), f"cat{c:02d}", 1, D(100 + c)) for m in (11, 12) for c in range(12)]
    monthly = spark.createDataFrame(rows, "year_month timestamp_ntz, category_name string, net_units long, "
                                          "net_sales decimal(20,2)")
    out = reports.top_month_categories(monthly).collect()
    assert len(out) == 10 and {r.year_month.month for r in out} == {11}
    assert [r.category_name for r in out[:2]] == ["cat11", "cat10"]
    per = reports.top_month_categories(monthly, per_month=True).collect()
    assert len(per) == 20


def test_date_only_upper_bound(spark):
    scans = _scans(spark, [("a", 1, "2024-12-31 00:00:00", "u1", 1, D("5.00"), dt.datetime(2025, 1, 1)),
                           ("b", 1, "2024-12-31 10:00:00", "u1", 1, D("7.00"), dt.datetime(2025, 1, 1))])
    items = spark.createDataFrame([("u1",)], "item_upc string")
    out = reports.store_period_sales(scans, items, "2024-12-01", "2024-12-31", store_id=1).collect()
    assert [(r.store_id, r.total_sales) for r in out] == [(1, D("5.00"))]


def test_string_edges(spark):
    df = spark.createDataFrame([("abcdef",), ("a.b",), (None,)], "s string")
    c = F.col("s")
    r = df.select(S.op_right(c, 2).alias("r"), S.op_substring(c, 2, 3).alias("sub"),
                  S.op_pad_left(c, 3, "0").alias("pad"), S.op_replace(c, ".", "[$0]").alias("rep"),
                  S.op_left(c, 0).alias("l0"), S.op_substring(c, 10, 2).alias("far")).collect()
    assert (r[0].r, r[0].sub, r[0].pad, r[0].l0, r[0].far) == ("ef", "cde", "abc", "", "")
    assert r[1].rep == "a[.]b" and r[2].r is None
    spaces = spark.createDataFrame([(" \ta b\n ",)], "s string").select(S.op_trim(F.col("s")).alias("t")).first()
    assert spaces.t == "\ta b\n"


def test_timestamp_granularity(spark):
    df = spark.range(1)
    week = add_timestamp(df, "_t", "week", "2024-12-01 10:00:00.123456").first()._t
    hour = add_timestamp(df, "_t", "HOUR", "2024-12-01 10:00:00.123456").first()._t
    assert week == dt.datetime(2024, 11, 25) and hour == dt.datetime(2024, 12, 1, 10, 0, 0, 123000)


def test_store_local_time(spark):
    scans = _scans(spark, [("a", 1, "x", "u", 1, None, dt.datetime(2024, 7, 1, 3, 0)),
                           ("b", 9, "x", "u", 1, None, dt.datetime(2024, 7, 1, 3, 0))])
    out = {r.scan_id: (r.offset_hours, r.arrival_local) for r in store_local_time(scans, _stores(spark)).collect()}
    assert out["a"] == (-8, dt.datetime(2024, 6, 30, 19, 0)) and out["b"] == (0, dt.datetime(2024, 7, 1, 3, 0))


def test_transform_error_paths(spark):
    df = spark.createDataFrame([("x ",)], "name string")
    unknown = [{"stringop.operation": "reverse", "stringop.source.column": "name", "stringop.dest.column": "n2"}]
    assert apply_transforms(df, unknown).columns == ["name"]
    bad_int = [{"stringop.operation": "LEFT", "stringop.source.column": "name", "stringop.dest.column": "n2",
                "stringop.param.length": "two"}]
    assert apply_transforms(df, bad_int).columns == ["name"]
    with pytest.raises(TransformConfigError):
        apply_transforms(df, bad_int, strict=True)
    with pytest.raises(KeyError):
        apply_transforms(df, [{"stringop.operation": "trim", "stringop.source.column": "nope",
                               "stringop.dest.column": "n2"}])
    upper = [{"stringop.operation": "toUpperCase", "stringop.source.column": "name", "stringop.dest.column": "name"}]
    assert apply_transforms(df, upper).first().name == "X "


def test_reading_tables_pins_utc(spark):
    import os
    from tillwright.sources.lake import read_table
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "stores")
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
