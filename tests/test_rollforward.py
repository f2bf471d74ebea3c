"""Stock rolled forward day by day, and its turnover."""

from datetime import date, datetime, timedelta

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, fill, spark_rows
from tillwright import schemas
from tillwright.operators.turnover import INVENTORY_TURNOVER_SQL, inventory_turnover
from tillwright.plans import inventory as jobs
from tillwright.plans.rollforward import POSITION, position_path, roll_day, roll_forward, scans_by_day
from tillwright.plans.tables import current_version, version_path

NOON = datetime(2026, 11, 1, 12)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("first,last", [(jobs.TURNOVER_FIRST, jobs.TURNOVER_LAST), (date(2026, 10, 12), date(2026, 10, 12))])
def test_turnover_matches_sql(spark, sf, first, last):
    assert_same_rows(jobs.inventory_turnover(spark, data_root(sf), first, last), data_root(sf),
                     fill(INVENTORY_TURNOVER_SQL, first=first, last=last))


def test_turnover_without_stock(spark):
    """One unit over two days: a sale on the first day leaves 5 of 6 on both."""
    trx = spark.createDataFrame([("t1", "Sale", date(2026, 10, 1), 1, item, 1, NOON, False) for item in (1, 2, 3)], schemas.INVENTORY_TRX)
    items = spark.createDataFrame([(1, 1), (2, None)], "item_id long, repl_qty int")
    found = inventory_turnover(trx, items, date(2026, 10, 1), date(2026, 10, 2))
    assert sorted(spark_rows(found)) == [(1, 1, 1, 5.0, 0.2), (1, 2, 1, None, None), (1, 3, 1, None, None)]


def test_days_follow_each_other(spark, scratch):
    """Closings open the next day, a counted key opens with its count, and one day can be run again."""
    sold = [(1, "a", 0, 3), (1, "a", 2, 2), (2, "a", 0, 1), (1, "b", 1, 1)]
    scans = spark.createDataFrame(
        [(f"s{k}", store, upc, qty, NOON + timedelta(days=day), "none", date(2026, 11, 1) + timedelta(days=day))
         for k, (store, upc, day, qty) in enumerate(sold)] + [("x", 1, "a", 9, NOON, "none", None)],
        "scan_id string, store_id long, item_upc string, unit_qty int, arrival_ts timestamp, restock string, sales_date date")
    items = spark.createDataFrame([(10, "a", 4), (11, "b", None)], "item_id long, item_upc string, repl_qty int")
    counts = spark.createDataFrame([(2, 10, 9, None, NOON), (3, 10, 5, 1, NOON)], schemas.INVENTORY_COUNTS)
    days = [date(2026, 11, d) for d in (1, 2, 3)]
    found = roll_forward(scans, items, counts, scratch)
    assert sorted(spark_rows(found)) == [(1, 10, days[0], 1, 4), (1, 10, days[2], 1, 8), (1, 11, days[1], None, 0), (2, 10, days[0], 8, 0)]

    path = position_path(scratch, days[2])
    roll_day(scans_by_day(scans.where("sales_date IS NOT NULL").join(items, "item_upc")), scratch, days[2], days[1])
    assert current_version(spark, path) == 2
    first, again = (spark_rows(spark.read.schema(POSITION).parquet(version_path(path, v))) for v in (1, 2))
    assert sorted(first, key=str) == sorted(again, key=str) and len(first) == 4
