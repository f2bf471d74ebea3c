"""Inventory jobs over the lake tables: opening stock, ledger upkeep and counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwright import schemas
from tillwright.operators import inventory as inv
from tillwright.operators import turnover
from tillwright.operators.dims import bounded_broadcast
from tillwright.plans import replenishment
from tillwright.plans.tables import read_current, read_stored, store_version, table_in
from tillwright.session import new_work_dir
from tillwright.sources.lake import read_table

# Clock of repeatable ledger-upkeep runs (store-local wall time).
TOMBSTONE_AS_OF = "2026-11-01 00:00:00"
# Requests due by this local time are delivered by the registered restock run.
DUE_BEFORE = "2026-11-01 00:00:00"
# First and last day of the turnover report: the month that the ledger covers.
TURNOVER_FIRST, TURNOVER_LAST = date(2026, 10, 1), date(2026, 10, 31)


def inventory_opening(spark: SparkSession, root: str) -> DataFrame:
    """Opening stock and on-order of every scanned store-item key."""
    items = bounded_broadcast(read_table(spark, root, "item_master"))
    rows = inv.inventory_scans(read_table(spark, root, "pos_scans"), items)
    return inv.opening(rows, read_table(spark, root, "inventory_counts"))


def ledger_live_rows(spark: SparkSession, root: str) -> DataFrame:
    return inv.live_entries(read_table(spark, root, "inventory_trx"))


def tombstone_transfers(spark: SparkSession, root: str, as_of: str = TOMBSTONE_AS_OF,
                        fraction: float = 0.2, warehouse: str | None = None) -> DataFrame:
    """Mark the oldest pending transfers deleted and append the markers to the stored ledger.

    Pending entries are read from the stored ledger when there is one, so a
    later run never marks an entry twice.
    """
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    path = table_in(warehouse, "inventory", "inventory_trx")
    ledger = read_stored(spark, path, read_table(spark, root, "inventory_trx"))
    markers = inv.tombstone_transfers(ledger, as_of, fraction)
    store_version(ledger.unionByName(markers), path, schemas.INVENTORY_TRX)
    return markers


def current_counts_snapshot(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the latest count per store and item into the stored counts table; an older count never replaces a newer one."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    path = table_in(warehouse, "inventory", "inventory_counts")
    counts = read_current(spark, path, schemas.INVENTORY_COUNTS).unionByName(read_table(spark, root, "inventory_counts"))
    return store_version(inv.current_count_table(counts), path, schemas.INVENTORY_COUNTS)


def inventory_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return inv.reconciliation(read_table(spark, root, "inventory_trx"),
                              read_table(spark, root, "inventory_counts"),
                              bounded_broadcast(read_table(spark, root, "item_master")))


def inventory_turnover(spark: SparkSession, root: str, first: date = TURNOVER_FIRST, last: date = TURNOVER_LAST) -> DataFrame:
    return turnover.inventory_turnover(read_table(spark, root, "inventory_trx"), read_table(spark, root, "item_master"), first, last)


def _stored(spark: SparkSession, root: str, warehouse: str):
    """Reader of the inventory tables as the warehouse has them, or as landed while it has none."""
    return lambda name: read_stored(spark, table_in(warehouse, "inventory", name), read_table(spark, root, name))


def reorder_requests(spark: SparkSession, root: str, as_of: str = TOMBSTONE_AS_OF,
                     warehouse: str | None = None) -> DataFrame:
    """Raise requests for keys below their lot; store the requests, Order entries and counts."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    stored = _stored(spark, root, warehouse)
    return replenishment.raise_requests(
        spark, stored("inventory_counts"), bounded_broadcast(read_table(spark, root, "item_master")),
        stored("restock_requests"), stored("inventory_trx"), warehouse, as_of)


def fulfil_restocks(spark: SparkSession, root: str, due_before: str = DUE_BEFORE,
                    warehouse: str | None = None) -> DataFrame:
    """Deliver due requests; store the Restock entries, the open requests and the counts."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    stored = _stored(spark, root, warehouse)
    return replenishment.deliver_requests(
        spark, stored("restock_requests"), stored("inventory_counts"), stored("inventory_trx"),
        warehouse, due_before, due_before)


# DuckDB statements of the same results, used by the tests as independent checks.
OPENING_SQL = f"""
WITH {inv.LATEST_COUNTS_CTE},
k AS (SELECT s.store_id, i.item_id, max(i.repl_qty) AS repl_qty
      FROM pos_scans s JOIN item_master i ON s.item_upc = i.item_upc GROUP BY ALL)
SELECT k.store_id, k.item_id,
       CAST(CASE WHEN lc.last_updated IS NOT NULL THEN lc.qty_in_stock
                 WHEN k.repl_qty = 1 THEN 6 ELSE k.repl_qty END AS INTEGER) AS qty_in_stock,
       CAST(CASE WHEN lc.last_updated IS NOT NULL THEN coalesce(lc.qty_on_order, 0) ELSE 0 END AS INTEGER)
         AS qty_on_order,
       lc.last_updated IS NOT NULL AS from_count
FROM k LEFT JOIN lc ON k.store_id = lc.store_id AND k.item_id = lc.item_id
"""
