"""Prices over time against independent statements, and hand-worked cases."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, fill
from tillwright.operators import prices as P
from tillwright.operators.scans import CURRENT_SCANS_SQL
from tillwright.plans import prices as jobs
from tillwright.sources.lake import read_table

ITEMS = "item_id long, category_code long, item_price decimal(10,2), item_upc string, repl_qty int, _frequency int"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.price_in_effect_at_scan, P.PRICE_IN_EFFECT_SQL),
                                     (jobs.price_change_effect, P.PRICE_CHANGE_EFFECT_SQL)])
def test_price_jobs_match_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, data_root(sf)), data_root(sf), fill(sql, current=CURRENT_SCANS_SQL))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_item_history_matches_sql(spark, sf):
    root = data_root(sf)
    assert_same_rows(P.item_history(read_table(spark, root, "item_master"), read_table(spark, root, "item_changes")),
                     root, P.ITEM_HISTORY_SQL)


def tables(spark, changes, scans):
    """One store at GMT-05 and two items; UPC 'a' moves from item 1 to item 2 in the tests."""
    items = spark.createDataFrame([(1, 7, Decimal("1.00"), "a", 1, 1), (2, 7, Decimal("5.00"), "b", 1, 1)], ITEMS)
    log = spark.createDataFrame([(seq, op, datetime.fromisoformat(ts), item, 7, price and Decimal(price), upc, 1, 1)
                                 for seq, op, ts, item, price, upc in changes],
                                f"change_seq long, op string, change_ts timestamp, {ITEMS}")
    stores = spark.createDataFrame([(1, "EST (GMT-05)")], "store_id long, timezone string")
    rows = spark.createDataFrame([(str(k), 1, ts, upc, 2, Decimal("2.00")) for k, (ts, upc) in enumerate(scans)],
                                 "scan_id string, store_id long, scan_datetime string, item_upc string, unit_qty int, unit_price decimal(10,2)")
    return rows, stores, items, log


def test_upc_moves_between_items(spark):
    changes = [(1, "u", "2026-11-02T12:00:00+00:00", 1, "1.50", "a"), (2, "d", "2026-11-20T12:00:00+00:00", 1, None, None),
               (3, "u", "2026-11-21T00:00:00+00:00", 2, "6.00", "a")]
    scans = [("2026-11-02 06:59:59", "a"), ("2026-11-02 07:00:00", "a"), ("2026-11-20 12:00:00", "a"),
             ("2026-11-20 19:00:00", "a"), ("2026-11-20 19:00:00", "b"), ("2026-11-20T19:00:00", "a")]
    got = {r.scan_id: (r.item_id, r.price_in_effect, r.amount_gap) for r in P.price_in_effect(*tables(spark, changes, scans)).collect()}
    none = (None, None, None)
    assert got == {"0": (1, Decimal("1.00"), Decimal("2.00")), "1": (1, Decimal("1.50"), Decimal("1.00")), "2": none,
                   "3": (2, Decimal("6.00"), Decimal("-8.00")), "4": none, "5": none}


def test_several_changes_in_one_week(spark):
    """A scan counts in every span that holds it; spans include their start and not their end."""
    changes = [(1, "u", "2026-11-10T05:00:00+00:00", 1, "1.50", "a"), (2, "u", "2026-11-12T05:00:00+00:00", 1, "1.75", "a"),
               (3, "u", "2026-11-13T05:00:00+00:00", 1, "1.75", "a")]
    scans = [(f"2026-11-{day:02} 00:00:00", "a") for day in (2, 3, 5, 10, 11, 12, 17, 18, 19)]
    got = {r.change_seq: (r.units_before, r.units_after) for r in P.price_change_effect(*tables(spark, changes, scans)).collect()}
    assert got == {1: (4, 6), 2: (6, 6)}


def test_no_scans(spark):
    assert P.price_in_effect(*tables(spark, [(1, "d", "2026-11-10T05:00:00+00:00", 1, None, None)], [("", None)])).count() == 1
