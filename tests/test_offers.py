"""Promotions against DuckDB, sampling properties and forecast accuracy on held-out days."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same_rows, fill
from tillwright import schemas
from tillwright.operators import forecast, promotions, sampling
from tillwright.plans import offers as P
from tillwright.plans.inputs import sales_inputs


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_promotions_match_sql(spark, sf):
    root = data_root(sf)
    assert_same_rows(P.apply_promotions(spark, root), root, promotions.PRICED_LINES_SQL)
    assert_same_rows(P.promotion_conversions(spark, root), root, promotions.CONVERSIONS_SQL)


def test_seed_promotions_match_sql(spark):
    root = data_root("sf0.01")
    sql = fill(promotions.SEED_PROMOTIONS_SQL, seed=P.SEED, fraction=0.3, as_of=P.SEED_AS_OF)
    out = P.seed_promotions(spark, root)
    assert_same_rows(out, root, sql)
    new = out.where("promotion_name LIKE 'Save on %' AND conversions = 0 AND start_date = DATE'2026-12-01'")
    assert new.where("discount_value < 5 OR discount_value > 9").count() == 0


def test_offer_rules_on_made_up_lines(spark):
    stores = spark.createDataFrame([(1, "PST (GMT-08)")], "store_id bigint, timezone string")
    items = spark.createDataFrame([(7, 20100, "00000000007")], "item_id bigint, category_code bigint, item_upc string")
    scans = spark.createDataFrame([
        ("a", 1, "2026-11-05 10:00:00", "00000000007", 3, decimal.Decimal("10.00"), dt.datetime(2026, 11, 5, 18)),
        ("b", 1, "2026-11-05 10:00:00", "00000000007", 0, decimal.Decimal("10.00"), dt.datetime(2026, 11, 5, 18)),
        ("c", 1, "2026-11-09 10:00:00", "00000000007", 2, decimal.Decimal("10.00"), dt.datetime(2026, 11, 9, 18))],
        schemas.POS_SCANS)
    d = dt.date
    promos = spark.createDataFrame([
        (1, None, d(2026, 11, 1), d(2026, 11, 5), "PCT_OFF", decimal.Decimal("15"), None, None, None, 0),
        (2, None, d(2026, 11, 5), d(2026, 11, 5), "BOGO", decimal.Decimal("0"), "PST (GMT-08)", 20100, None, 0),
        (3, None, d(2026, 11, 5), d(2026, 11, 5), "AMT_OFF", decimal.Decimal("20"), "pst (gmt-08)", None, None, 0),
        (4, None, d(2026, 11, 9), d(2026, 11, 1), "NEW_PRICE", decimal.Decimal("1"), None, None, None, 0)],
        schemas.PROMOTIONS)
    got = {r.scan_id: (r.promotion_id, r.list_amount, r.net_amount)
           for r in promotions.priced_lines(scans, stores, items, promos).collect()}
    # BOGO on 3 units charges 2 (20.00), cheaper than 15% off (25.50); promotion 3 has the wrong case.
    assert got["a"] == (2, decimal.Decimal("30.00"), decimal.Decimal("20.00"))
    assert got["b"] == (None, decimal.Decimal("0.00"), decimal.Decimal("0.00"))
    # Promotion 4 ends before it starts, so it never applies.
    assert got["c"] == (None, decimal.Decimal("20.00"), decimal.Decimal("20.00"))


def test_sample_rows_repeatable_and_uniform(spark):
    df = spark.range(0, 200).withColumnRenamed("id", "item_id")
    a = [r.item_id for r in sampling.sample_rows(df.repartition(3), "item_id", 20, 7).collect()]
    b = [r.item_id for r in sampling.sample_rows(df.repartition(11), "item_id", 20, 7).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 20
    assert sampling.sample_rows(df, "item_id", 500, 7).count() == 200
    hits = {}
    for seed in range(60):
        for r in sampling.sample_rows(spark.range(0, 10).withColumnRenamed("id", "item_id"),
                                      "item_id", 5, seed).collect():
            hits[r.item_id] = hits.get(r.item_id, 0) + 1
    assert all(15 <= v <= 45 for v in hits.values())


def test_weighted_sample_shares(spark):
    # Weights 60/30/10 with a zero and a NULL weight that must never be drawn.
    items = spark.createDataFrame([(1, 60), (2, 30), (3, 10), (4, 0), (5, None)],
                                  "item_id bigint, _frequency int")
    draws = sampling.weighted_sample(spark, items.repartition(2), "item_id", "_frequency", 2000, 5, buckets=16)
    counts = {r.item_id: r["count"] for r in draws.groupBy("item_id").count().collect()}
    assert draws.count() == 2000 and draws.select("draw").distinct().count() == 2000
    assert set(counts) <= {1, 2, 3}
    for k, p in ((1, 0.6), (2, 0.3), (3, 0.1)):
        assert abs(counts.get(k, 0) / 2000 - p) < 0.05
    again = sampling.weighted_sample(spark, items.repartition(5), "item_id", "_frequency", 2000, 5, buckets=16)
    assert sorted(draws.collect()) == sorted(again.collect())


def test_forecast_beats_mean_on_held_out_days(spark):
    t = sales_inputs(spark, data_root("sf0.01"))
    daily = forecast.daily_sales(t.scans, t.stores, t.catalog).cache()
    last = daily.agg(F.max("sales_date")).first()[0]
    cut = last - dt.timedelta(days=7)
    train, test = daily.where(F.col("sales_date") <= cut), daily.where(F.col("sales_date") > cut)
    first = daily.agg(F.min("sales_date")).first()[0]
    model = forecast.fit_forecaster(train, first)
    pred = forecast.forecast(model, test.select("category", "region", "sales_date"), first)
    joined = pred.join(test, ["category", "region", "sales_date"])
    mean = train.agg(F.avg("net_sales")).first()[0]
    err = joined.agg(F.avg(F.abs(F.col("forecast_net_sales") - F.col("net_sales")))).first()[0]
    base = test.agg(F.avg(F.abs(F.col("net_sales") - F.lit(mean)))).first()[0]
    assert err < base
    out = P.sales_forecast_model(spark, data_root("sf0.01"))
    assert out.count() == daily.select("category", "region").distinct().count() * 7
