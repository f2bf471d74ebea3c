"""Inventory rules: a hand-worked trace, invariants and the ledger upkeep jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same_rows, fill
from tillwright import schemas
from tillwright.operators import inventory as inv
from tillwright.operators.segmented import replay_segmented
from tillwright.plans import inventory as P

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)


def _scans(spark, rows):
    data = [(f"s{store}-{upc}-{seq}", store, upc, qty, T0 + dt.timedelta(minutes=seq), restock)
            for store, upc, seq, qty, restock in rows]
    return spark.createDataFrame(
        data, "scan_id string, store_id bigint, item_upc string, unit_qty int, arrival_ts timestamp, "
              "restock string")


def _items(spark):
    return spark.createDataFrame([(10, "00000000010", 4), (11, "00000000011", 1)],
                                 "item_id bigint, item_upc string, repl_qty int")


def _no_counts(spark):
    return spark.createDataFrame([], schemas.INVENTORY_COUNTS)


def _entries(df):
    out = {}
    for r in df.orderBy("item_id", "seq", "step").collect():
        out.setdefault((r.item_id, r.seq), []).append((r.trx_type, r.unit_qty, r.qty_in_stock, r.qty_on_order))
    return out


def test_hand_worked_trace(spark):
    rows = [(1, "00000000010", 1, 1, "none"), (1, "00000000010", 2, 4, "none"),
            (1, "00000000010", 3, 1, "lot"), (1, "00000000010", 4, 0, "none"),
            (1, "00000000010", 5, 2, "none"), (1, "00000000010", 6, 1, "all"),
            (1, "00000000010", 7, 1, "lot"),
            (1, "00000000011", 1, 4, "none"), (1, "00000000011", 2, 3, "all")]
    ledger = inv.inventory_ledger(_scans(spark, rows), _items(spark), _no_counts(spark))
    got = _entries(ledger)
    assert got[(10, 1)] == [("Sale", 1, 3, 0), ("Order", 4, 3, 4)]
    assert got[(10, 2)] == [("Sale", 4, -1, 4), ("TransferIn", 2, 1, 4), ("TransferOut", 2, 1, 4),
                            ("Order", 4, 1, 8)]
    assert got[(10, 3)] == [("Restock", 4, 5, 4), ("Sale", 1, 4, 4)]
    assert got[(10, 4)] == [("Sale", 0, 4, 4)]
    assert got[(10, 5)] == [("Sale", 2, 2, 4), ("Order", 4, 2, 8)]
    assert got[(10, 6)] == [("Restock", 8, 10, 0), ("Sale", 1, 9, 0)]
    assert got[(10, 7)] == [("Sale", 1, 8, 0)]
    assert got[(11, 1)] == [("Sale", 4, 2, 0)]
    assert got[(11, 2)] == [("Sale", 3, -1, 0), ("TransferIn", 2, 1, 0), ("TransferOut", 2, 1, 0)]
    counts = {(r.item_id): (r.qty_in_stock, r.qty_on_order, r.last_seq)
              for r in inv.current_counts(ledger).collect()}
    assert counts == {10: (8, 0, 7), 11: (1, 0, 2)}
    ids = [r.trx_id for r in ledger.collect()]
    assert len(set(ids)) == len(ids)
    again = [r.trx_id for r in inv.inventory_ledger(_scans(spark, rows), _items(spark),
                                                    _no_counts(spark)).collect()]
    assert sorted(ids) == sorted(again)


def test_counted_opening_and_partition_independence(spark):
    rows = [(store, "00000000010", seq, (seq * 7) % 5, ("none", "lot", "all")[seq % 3])
            for store in (1, 2, 3) for seq in range(1, 40)]
    counts = spark.createDataFrame([(2, 10, 2, 3, T0), (2, 10, 9, None, T0 - dt.timedelta(days=1))],
                                   schemas.INVENTORY_COUNTS)
    scans = _scans(spark, rows)
    a = inv.ledger_columns(inv.inventory_ledger(scans, _items(spark), counts))
    b = inv.ledger_columns(inv.with_trx_id(inv.replay(
        inv.with_opening(inv.inventory_scans(scans.repartition(7), _items(spark)), counts), partitions=3)))
    assert sorted(a.collect()) == sorted(b.collect())
    first = a.where("store_id = 2 AND seq = 1").orderBy("step").first()
    # The latest count (2 in stock, 3 on order) opens the key; a lot delivery of 4 comes first.
    assert (first.trx_type, first.unit_qty, first.qty_in_stock, first.qty_on_order) == ("Restock", 4, 6, -1)
    # Invariant: no scan leaves stock below 1.
    last = (a.groupBy("store_id", "seq").agg(F.max(F.struct("step", "qty_in_stock", "qty_on_order")).alias("l"))
            .select("l.*").collect())
    assert all(r.qty_in_stock >= 1 for r in last)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (P.ledger_live_rows, inv.LEDGER_LIVE_ROWS_SQL),
    (P.current_counts_snapshot, inv.CURRENT_COUNTS_SNAPSHOT_SQL),
    (P.inventory_reconciliation, inv.RECONCILIATION_SQL),
    (P.reorder_requests, inv.REORDER_REQUESTS_SQL),
    (P.inventory_opening, P.OPENING_SQL),
])
def test_upkeep_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fulfil_and_tombstones(spark, sf):
    root = data_root(sf)
    assert_same_rows(P.fulfil_restocks(spark, root), root,
                     fill(inv.FULFIL_RESTOCKS_SQL, due_before=P.DUE_BEFORE))
    assert_same_rows(P.tombstone_transfers(spark, root), root,
                     fill(inv.TOMBSTONE_TRANSFERS_SQL, fraction=0.2, as_of=P.TOMBSTONE_AS_OF))


def test_tombstone_counts(spark):
    def trx(n):
        return spark.createDataFrame(
            [(f"t{i:02d}", "TransferOut", dt.date(2026, 10, 1), 1, 10, 1, T0 + dt.timedelta(minutes=i), False)
             for i in range(n)], schemas.INVENTORY_TRX)
    for n, k in ((4, 0), (5, 1), (14, 2)):
        marks = inv.tombstone_transfers(trx(n), "2026-11-01 00:00:00").orderBy("trx_id").collect()
        assert [m.trx_id for m in marks] == [f"t{i:02d}" for i in range(k)]
        assert all(m.is_deleted for m in marks)


def test_hot_key_replay_equals_whole_key_replay(spark):
    # One store-item key holds most rows; it is cut across many segments.
    hot = [(1, "00000000010", seq, (seq * 5) % 7, ("none", "lot", "all", "none")[seq % 4])
           for seq in range(1, 1201)]
    cold = [(store, "00000000011", seq, seq % 3, ("lot", "none")[seq % 2])
            for store in range(2, 12) for seq in range(1, 30)]
    rows = inv.with_opening(inv.inventory_scans(_scans(spark, hot + cold), _items(spark)), _no_counts(spark))
    whole = inv.replay_by_key(rows, partitions=4)
    split = replay_segmented(rows, segments=16)
    cols = ["store_id", "item_id", "seq", "step", "trx_type", "unit_qty", "qty_in_stock", "qty_on_order"]
    assert sorted(whole.select(*cols).collect()) == sorted(split.select(*cols).collect())
    parts = split.where("store_id = 1").select("seq").count()
    assert parts >= 1200


def test_replay_picks_segments_for_hot_keys(spark, monkeypatch):
    hot = [(1, "00000000010", seq, seq % 4, ("none", "all")[seq % 2]) for seq in range(1, 300)]
    rows = inv.with_opening(inv.inventory_scans(_scans(spark, hot), _items(spark)), _no_counts(spark))
    monkeypatch.setattr(inv, "HOT_KEY_MIN_ROWS", 10)
    cols = ["store_id", "item_id", "seq", "step", "trx_type", "unit_qty", "qty_in_stock", "qty_on_order"]
    auto = inv.replay(rows, partitions=8).select(*cols).collect()
    assert sorted(auto) == sorted(inv.replay_by_key(rows).select(*cols).collect())
