"""Replenishment runs that also write their side effects.

Raising requests appends the requests and one ``Order`` ledger entry each
and upserts the counts with the new on-order; delivering requests appends a
``Restock`` entry per request, retires the delivered requests and upserts
the counts.  Every output is written as a new version of its table, so a
failed run leaves the previous versions readable and a rerun of the same
inputs writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright import schemas
from tillwright.functions.ids import consecutive_ids
from tillwright.operators import inventory as inv
from tillwright.operators.changes import merge_upsert
from tillwright.plans.tables import read_current, write_next


def _table(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/inventory/{name}"


def raise_requests(spark: SparkSession, counts: DataFrame, items: DataFrame, requests: DataFrame,
                   ledger: DataFrame, warehouse: str, as_of) -> DataFrame:
    """Raise one-lot requests for keys below their lot and write the three tables."""
    new = inv.reorder_requests(counts, items)
    largest = requests.agg(F.max("request_id")).first()[0] or 0
    rows = consecutive_ids(new, inv.KEY, largest + 1, "request_id").select(
        "request_id", *inv.KEY, "request_qty", F.lit(as_of).cast("timestamp_ntz").alias("requested_at"),
        F.lit(None).cast("timestamp_ntz").alias("due_at"))
    write_next(requests.unionByName(rows), _table(warehouse, "restock_requests"))
    write_next(ledger.unionByName(inv.order_entries(new, as_of)), _table(warehouse, "inventory_trx"))
    current = inv.current_count_table(counts)
    upd = new.select(*inv.KEY, "qty_in_stock", F.col("new_qty_on_order").alias("qty_on_order"),
                     F.lit(as_of).cast("timestamp_ntz").alias("last_updated"))
    write_next(merge_upsert(current, upd, inv.KEY), _table(warehouse, "inventory_counts"))
    return new.select(*inv.KEY, "qty_in_stock", "request_qty", "new_qty_on_order")


def deliver_requests(spark: SparkSession, requests: DataFrame, counts: DataFrame, ledger: DataFrame,
                     warehouse: str, due_before, as_of) -> DataFrame:
    """Deliver due requests and write the ledger, the open requests and the counts."""
    result = inv.fulfil_restocks(requests, counts, due_before)
    delivered = inv.delivered_requests(requests, due_before)
    write_next(ledger.unionByName(inv.restock_entries(delivered, as_of)), _table(warehouse, "inventory_trx"))
    write_next(requests.join(delivered.select("request_id"), "request_id", "left_anti"),
               _table(warehouse, "restock_requests"))
    upd = result.select(*inv.KEY, "qty_in_stock", "qty_on_order",
                        F.lit(as_of).cast("timestamp_ntz").alias("last_updated"))
    write_next(merge_upsert(inv.current_count_table(counts), upd, inv.KEY), _table(warehouse, "inventory_counts"))
    return result


def read_table_version(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_current(spark, _table(warehouse, name), schemas.TABLES[name])
