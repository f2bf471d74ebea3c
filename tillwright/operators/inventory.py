"""The store inventory ledger: per store and item, replay each scan through the rules.

Rules, applied in order for every scan of a (store, item) key:

1. Restock: with something on order and a delivery flag of ``lot`` (one
   reorder lot) or ``all`` (the whole order), move it into stock.
2. Sale: subtract the scanned quantity, even when it is 0 (a void).
3. Transfer: if stock fell below 1, a TransferIn of ``1 - stock`` lifts it
   to 1 and an equal TransferOut (which changes nothing) follows.
4. Order: if stock is below the reorder lot, order one lot, even when an
   order is already open.

A key starts from its latest physical count, else from one lot of stock (6
when the lot is 1) and nothing on order.  The rules depend on the previous
state, so each key is replayed in order: scans are hash-partitioned by key,
sorted inside each partition, and folded by a streaming function that holds
only the current key's state.  No key is ever gathered into memory whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright.functions.ids import consecutive_ids, stable_id

RESTOCK, SALE, TRANSFER_IN, TRANSFER_OUT, ORDER = "Restock", "Sale", "TransferIn", "TransferOut", "Order"
STEP_OF = {RESTOCK: 1, SALE: 2, TRANSFER_IN: 3, TRANSFER_OUT: 4, ORDER: 5}
LOT, ALL, NONE = "lot", "all", "none"
KEY = ["store_id", "item_id"]


def scan_order():
    """Order of scans within a key: arrival, then id, then the larger quantity first."""
    return [F.col("arrival_ts").asc_nulls_first(), F.col("scan_id").asc_nulls_first(),
            F.col("unit_qty").desc_nulls_last()]

REPLAY_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("scan_id", T.StringType()),
    T.StructField("trx_type", T.StringType()),
    T.StructField("unit_qty", T.IntegerType()),
    T.StructField("qty_in_stock", T.IntegerType()),
    T.StructField("qty_on_order", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("period", T.DateType()),
])

# A key is hot when it holds more rows than this and more than one task's share.
HOT_KEY_MIN_ROWS = 100_000

PASS_SCHEMA = T.StructType(REPLAY_SCHEMA.fields + [
    T.StructField("_part", T.IntegerType()),
    T.StructField("_summary", T.StringType()),
    T.StructField("_rows", T.LongType()),
])

LEDGER_COLUMNS = ["store_id", "item_id", "seq", "step", "scan_id", "trx_type", "unit_qty",
                  "qty_in_stock", "qty_on_order", "trx_id"]


def lot_opening(repl_qty):
    """Opening stock of a key never counted: one lot, or 6 for single-unit lots.

    An unknown lot (NULL) gives an unknown opening stock.
    """
    if repl_qty is None:
        return None
    return 6 if repl_qty == 1 else repl_qty


def apply_rules(stock, on_order, repl, qty, restock, emit):
    """Apply the rules for one scan; ``emit(trx_type, qty, stock, on_order)`` gets each entry.

    Unknown values (None) behave as in SQL: a rule whose test or quantity
    involves them does not fire, and arithmetic on them stays unknown.
    """
    if on_order is not None and on_order > 0 and restock in (LOT, ALL):
        q = repl if restock == LOT else on_order
        if q is not None:
            stock = None if stock is None else stock + q
            on_order -= q
            emit(RESTOCK, q, stock, on_order)
    stock = None if stock is None else stock - qty
    emit(SALE, qty, stock, on_order)
    if stock is not None and stock < 1:
        q = 1 - stock
        stock += q
        emit(TRANSFER_IN, q, stock, on_order)
        emit(TRANSFER_OUT, q, stock, on_order)
    if stock is not None and repl is not None and stock < repl:
        on_order += repl
        emit(ORDER, repl, stock, on_order)
    return stock, on_order


def _int_or_none(v):
    return None if v is None or v != v else int(v)


def fold_segments(starts: dict, emit_entries: bool = True):
    """The rules as a pandas batch function over sorted segments.

    Rows carry ``_part`` and are sorted by part, key and scan order; a
    segment is the run of one key inside one part.  A segment starts from
    ``starts[(part, store, item)] = (stock, on_order, seq)`` when given, else
    from the key's opening; ``open_seq`` scans were numbered before these rows.  The function emits ledger entries (unless
    ``emit_entries`` is false) and, at the end, one summary row for the first
    and the last segment of every part with its row count and final state.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seg = None
        stock = on_order = seq = 0
        rows_in_seg = 0
        firsts, lasts = {}, {}

        def close():
            part = seg[0]
            summary = (seg, rows_in_seg, stock, on_order, seq)
            firsts.setdefault(part, summary)
            lasts[part] = summary

        for pdf in batches:
            out = {c: [] for c in PASS_SCHEMA.names}
            cur = {}

            def emit(kind, q, s, o):
                out["store_id"].append(cur["store"])
                out["item_id"].append(cur["item"])
                out["seq"].append(cur["seq"])
                out["step"].append(STEP_OF[kind])
                out["scan_id"].append(cur["scan"])
                out["trx_type"].append(kind)
                out["unit_qty"].append(q)
                out["qty_in_stock"].append(s)
                out["qty_on_order"].append(o)
                out["arrival_ts"].append(cur["arrival"])
                out["period"].append(cur["period"])
                out["_part"].append(cur["part"])
                out["_summary"].append(None)
                out["_rows"].append(None)

            def skip(kind, q, s, o):
                return None

            cols = [pdf[c].tolist() for c in ("_part", "store_id", "item_id", "scan_id", "unit_qty", "repl_qty",
                                              "restock", "open_stock", "open_on_order", "open_seq", "arrival_ts",
                                              "period")]
            for part, store, item, scan, qty, repl, restock, o_stock, o_order, o_seq, arrival, period in zip(*cols):
                key = (part, store, item)
                if key != seg:
                    if seg is not None:
                        close()
                    seg = key
                    rows_in_seg = 0
                    if key in starts:
                        stock, on_order, seq = starts[key]
                    elif _int_or_none(o_order) is not None:
                        stock, on_order, seq = _int_or_none(o_stock), int(o_order), 0
                    else:
                        stock, on_order, seq = lot_opening(_int_or_none(repl)), 0, 0
                    seq += o_seq
                seq += 1
                rows_in_seg += 1
                cur.update(store=store, item=item, seq=seq, scan=scan, arrival=arrival, period=period, part=part)
                stock, on_order = apply_rules(stock, on_order, _int_or_none(repl), int(qty), restock,
                                                  emit if emit_entries else skip)
            if out["store_id"]:
                yield pd.DataFrame(out).astype({"seq": "int64", "step": "int32", "unit_qty": "Int32",
                                                "qty_in_stock": "Int32", "qty_on_order": "Int32",
                                                "_part": "int32", "_rows": "Int64"})
        if seg is not None:
            close()
        summary = {c: [] for c in PASS_SCHEMA.names}
        for part in firsts:
            marks = [("first", firsts[part])] if firsts[part][0] != lasts[part][0] else [("both", firsts[part])]
            if firsts[part][0] != lasts[part][0]:
                marks.append(("last", lasts[part]))
            for mark, ((p, store, item), n, s, o, q) in marks:
                for c in PASS_SCHEMA.names:
                    summary[c].append(None)
                summary["_part"][-1] = p
                summary["store_id"][-1] = store
                summary["item_id"][-1] = item
                summary["seq"][-1] = q
                summary["qty_in_stock"][-1] = s
                summary["qty_on_order"][-1] = o
                summary["_summary"][-1] = mark
                summary["_rows"][-1] = n
        if summary["_part"]:
            yield pd.DataFrame(summary).astype({"seq": "int64", "step": "Int32", "unit_qty": "Int32",
                                                "qty_in_stock": "Int32", "qty_on_order": "Int32",
                                                "_part": "int32", "_rows": "Int64"})
    return run


def latest_counts(counts: DataFrame) -> DataFrame:
    """The latest physical count per key (copies collapse; NULL on-order kept)."""
    latest = F.max(F.struct("last_updated", "qty_in_stock", "qty_on_order")).alias("_c")
    return (counts.groupBy(*KEY).agg(latest)
            .select(*KEY, "_c.qty_in_stock", "_c.qty_on_order", "_c.last_updated"))


def inventory_scans(scans: DataFrame, items: DataFrame) -> DataFrame:
    """Scan rows whose UPC is a known item, with ``item_id`` and ``repl_qty`` (all rows kept)."""
    lookup = items.select("item_upc", "item_id", "repl_qty").where(F.col("item_upc").isNotNull())
    return scans.join(lookup, "item_upc")


def opening(scan_rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Opening stock and on-order of every key with a scan, and whether a count supplied it."""
    keys = scan_rows.groupBy(*KEY).agg(F.max("repl_qty").alias("repl_qty"))
    latest = latest_counts(counts)
    return (keys.join(latest, KEY, "left")
            .select(*KEY,
                    F.when(F.col("last_updated").isNotNull(), F.col("qty_in_stock"))
                    .otherwise(F.when(F.col("repl_qty") == 1, F.lit(6)).otherwise(F.col("repl_qty")))
                    .cast("int").alias("qty_in_stock"),
                    F.when(F.col("last_updated").isNotNull(), F.coalesce(F.col("qty_on_order"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("int").alias("qty_on_order"),
                    F.col("last_updated").isNotNull().alias("from_count")))


def with_opening(scan_rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach the key's counted opening (NULL when never counted) to every scan row.

    Rows then carry ``repl_qty``, ``restock``, ``open_stock`` and
    ``open_on_order``, the columns the fold reads besides the scan itself.
    """
    return with_latest_count(scan_rows, latest_counts(counts))


def with_latest_count(scan_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """The same from counts of which each key has one, as :func:`latest_counts` gives them."""
    latest = latest.select(
        *KEY, F.col("qty_in_stock").alias("open_stock"),
        F.coalesce(F.col("qty_on_order"), F.lit(0)).alias("open_on_order"))
    return scan_rows.join(latest, KEY, "left")


def replay_columns(rows: DataFrame, period=None) -> list:
    """The columns that the fold reads; without ``open_seq`` every key's numbers start from 1."""
    seq = F.coalesce("open_seq", F.lit(0)) if "open_seq" in rows.columns else F.lit(0)
    return [*KEY, "scan_id", "unit_qty", "repl_qty", "restock", "open_stock", "open_on_order",
            seq.cast("long").alias("open_seq"), "arrival_ts",
            (F.col(period) if period else F.lit(None).cast("date")).alias("period")]


def has_hot_key(heaviest: int | None, total: int | None, partitions: int) -> bool:
    """Whether one key's rows are too many for one task."""
    return bool(total) and heaviest > max(HOT_KEY_MIN_ROWS, total / partitions)


def replay(rows: DataFrame, period=None, partitions: int | None = None, scans: DataFrame | None = None) -> DataFrame:
    """Run the rules over prepared rows (see :func:`fold_segments`) for every key.

    ``period`` optionally names a column (e.g. the local sales date) that is
    ordered before arrival inside a key and carried to the output.  When no
    key holds more than one task's share of the rows, keys are hash-partitioned
    and folded whole in one pass; otherwise the replay is cut into ordered
    segments that stay parallel inside hot keys (see ``operators.segmented``).
    Both give the same rows.  ``scans`` may give the rows as they were before
    their openings were joined, which are faster to count.
    """
    from tillwright.operators.segmented import replay_segmented
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = (rows if scans is None else scans).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    heaviest, total = sizes.agg(F.max("n"), F.sum("n")).first()
    return (replay_segmented if has_hot_key(heaviest, total, n) else replay_by_key)(rows, period, partitions)


def replay_by_key(rows: DataFrame, period=None, partitions: int | None = None) -> DataFrame:
    """The same replay with every key folded whole in one task (hash-partitioned by key).

    Without ``partitions`` adaptive execution merges small ones, so that few rows don't start many Python tasks.
    """
    prepared = rows.select(F.lit(0).alias("_part"), *replay_columns(rows, period))
    order = [*KEY] + ([F.col("period").asc_nulls_first()] if period else []) + scan_order()
    dealt = prepared.repartition(partitions, *KEY) if partitions else prepared.repartition(*KEY)
    return (dealt.sortWithinPartitions(*order)
            .mapInPandas(fold_segments({}), PASS_SCHEMA)
            .where(F.col("_summary").isNull()).select(*REPLAY_SCHEMA.names))


def with_trx_id(entries: DataFrame) -> DataFrame:
    """Add a ``trx_id`` that is unique per entry and repeats on every rerun."""
    return entries.withColumn("trx_id", stable_id("store_id", "item_id", "seq", "step"))


def inventory_ledger(scans: DataFrame, items: DataFrame, counts: DataFrame) -> DataFrame:
    """Every ledger entry of every scan, with running stock and on-order.

    ``scans`` must carry a ``restock`` column of ``none``, ``lot`` or ``all``.
    Voids sell 0 and redelivered copies count again.
    """
    rows = with_opening(inventory_scans(scans, items), counts)
    return with_trx_id(replay(rows))


def ledger_columns(ledger: DataFrame) -> DataFrame:
    return ledger.select(*LEDGER_COLUMNS)


def current_counts(ledger: DataFrame, since=None) -> DataFrame:
    """Stock and on-order per key after its last entry, with its highest ``seq``.

    With ``since`` (an instant) only keys whose last scan arrived after it
    are kept, as an incremental count flush would.
    """
    last = F.max(F.struct("seq", "step", "qty_in_stock", "qty_on_order")).alias("_l")
    out = ledger.groupBy(*KEY).agg(last, F.max("arrival_ts").alias("_arrival"))
    if since is not None:
        out = out.where(F.col("_arrival") > F.lit(since).cast("timestamp"))
    return out.select(*KEY, "_l.qty_in_stock", "_l.qty_on_order", F.col("_l.seq").alias("last_seq"))


def stockout_exposure(ledger: DataFrame) -> DataFrame:
    """Per key: scans replayed, scans that needed a transfer to lift stock to one unit, and their share.

    A high share means the shelf ran out often between deliveries.
    """
    per_scan = ledger.groupBy(*KEY, "seq").agg(F.bool_or(F.col("trx_type") == TRANSFER_IN).alias("_short"))
    return (per_scan.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("scans"), F.count(F.when(F.col("_short"), 1)).alias("short_scans"))
            .withColumn("exposure", F.col("short_scans") / F.col("scans")))


def daily_closing(ledger: DataFrame) -> DataFrame:
    """Closing stock and on-order per key and period of a ledger replayed by period."""
    last = F.max(F.struct("seq", "step", "qty_in_stock", "qty_on_order")).alias("_l")
    return (ledger.groupBy(*KEY, "period").agg(last)
            .select(*KEY, F.col("period").alias("sales_date"), "_l.qty_in_stock", "_l.qty_on_order"))


def live_entries(trx: DataFrame) -> DataFrame:
    """Live ledger entries: copies collapse and tombstoned ids are removed.

    Rows of a ``trx_id`` with ``is_deleted`` true mark the entry deleted; the
    remaining entry takes its columns from its latest non-deleted row.
    """
    cols = ["trx_timestamp", "trx_type", "inv_date", "store_id", "item_id", "unit_qty"]
    live_row = F.max(F.when(~F.col("is_deleted"), F.struct(*cols))).alias("_r")
    return (trx.groupBy("trx_id").agg(F.bool_or("is_deleted").alias("_dead"), live_row)
            .where(~F.col("_dead") & F.col("_r").isNotNull())
            .select("trx_id", "_r.trx_type", "_r.inv_date", "_r.store_id", "_r.item_id",
                    "_r.unit_qty", "_r.trx_timestamp", F.lit(False).alias("is_deleted")))


def tombstone_transfers(trx: DataFrame, as_of, fraction: float = 0.2) -> DataFrame:
    """Deletion markers for the oldest ``floor(fraction * n)`` pending TransferOut entries.

    Pending entries are live TransferOut entries; the chosen ones are the
    earliest by time, then id, and keep their original ``trx_id``.  Ranks come
    from range-partitioned numbering, so no task sorts all entries.
    """
    pending = live_entries(trx).where(F.col("trx_type") == TRANSFER_OUT)
    n = pending.count()
    k = int(np.floor(fraction * n + 1e-9))
    if k <= 0:
        return pending.limit(0).withColumn("is_deleted", F.lit(True))
    ranked = consecutive_ids(pending, ["trx_timestamp", "trx_id"], 1, "_rank")
    return (ranked.where(F.col("_rank") <= k)
            .select("trx_id", "trx_type", "inv_date", "store_id", "item_id", "unit_qty",
                    F.lit(as_of).cast("timestamp_ntz").alias("trx_timestamp"),
                    F.lit(True).alias("is_deleted")))


def reconciliation(trx: DataFrame, counts: DataFrame, items: DataFrame) -> DataFrame:
    """Ledger-implied stock against the latest physical count per key.

    ``ledger_stock`` is the lot opening plus restocks and transfers in less
    sales; ``ledger_on_order`` is orders less restocks.  Keys of unknown items
    drop from the ledger side; a key missing on one side gets NULLs there.
    """
    def total(kind):
        return F.sum(F.when(F.col("trx_type") == kind, F.col("unit_qty")).otherwise(0))

    ledger = (live_entries(trx).groupBy(*KEY)
              .agg(total(RESTOCK).alias("r"), total(TRANSFER_IN).alias("ti"), total(SALE).alias("s"),
                   total(ORDER).alias("o"))
              .join(items.select("item_id", "repl_qty"), "item_id")
              .select(*KEY,
                      (F.when(F.col("repl_qty") == 1, 6).otherwise(F.col("repl_qty"))
                       + F.col("r") + F.col("ti") - F.col("s")).cast("int").alias("ledger_stock"),
                      (F.col("o") - F.col("r")).cast("int").alias("ledger_on_order")))
    counted = latest_counts(counts).select(*KEY, F.col("qty_in_stock").alias("counted_stock"),
                                           F.col("qty_on_order").alias("counted_on_order"))
    return (ledger.join(counted, KEY, "full")
            .select(*KEY, "ledger_stock", "ledger_on_order", "counted_stock", "counted_on_order",
                    (F.col("counted_stock") - F.col("ledger_stock")).cast("int").alias("stock_gap")))


def current_count_table(counts: DataFrame) -> DataFrame:
    """The current count per key: the latest count wins, copies count once."""
    return latest_counts(counts).select(*KEY, "qty_in_stock", "qty_on_order", "last_updated")


def reorder_requests(counts: DataFrame, items: DataFrame) -> DataFrame:
    """A request of one lot for every key whose current stock is below its lot."""
    cur = latest_counts(counts)
    return (cur.join(items.select("item_id", "repl_qty"), "item_id")
            .where(F.col("qty_in_stock") < F.col("repl_qty"))
            .select(*KEY, "qty_in_stock", F.col("repl_qty").alias("request_qty"),
                    (F.coalesce(F.col("qty_on_order"), F.lit(0)) + F.col("repl_qty"))
                    .cast("int").alias("new_qty_on_order")))


def fulfil_restocks(requests: DataFrame, counts: DataFrame, due_before) -> DataFrame:
    """Deliver due requests: stock rises by the delivered total and on-order falls."""
    due = (requests.groupBy("request_id")
           .agg(F.max(F.struct("store_id", "item_id", "request_qty", "due_at")).alias("_r"))
           .select("_r.*")
           .where(F.col("due_at").isNotNull() & (F.col("due_at") <= F.lit(due_before).cast("timestamp_ntz"))
                  & (F.col("request_qty") > 0)))
    delivered = due.groupBy(*KEY).agg(F.sum("request_qty").cast("int").alias("restocked"))
    cur = latest_counts(counts)
    return (delivered.join(cur, KEY, "left")
            .select(*KEY, "restocked",
                    (F.coalesce(F.col("qty_in_stock"), F.lit(0)) + F.col("restocked")).cast("int")
                    .alias("qty_in_stock"),
                    F.greatest(F.lit(0), F.coalesce(F.col("qty_on_order"), F.lit(0)) - F.col("restocked"))
                    .cast("int").alias("qty_on_order")))


def order_entries(requests: DataFrame, as_of) -> DataFrame:
    """One ``Order`` ledger entry per new replenishment request."""
    return requests.select(
        stable_id(F.lit("order"), "store_id", "item_id", F.lit(str(as_of))).alias("trx_id"),
        F.lit(ORDER).alias("trx_type"), F.to_date(F.lit(as_of)).alias("inv_date"), *KEY,
        F.col("request_qty").alias("unit_qty"), F.lit(as_of).cast("timestamp_ntz").alias("trx_timestamp"),
        F.lit(False).alias("is_deleted"))


def restock_entries(delivered: DataFrame, as_of) -> DataFrame:
    """One ``Restock`` ledger entry per delivered request, keyed by the request."""
    return delivered.select(
        stable_id(F.lit("restock"), "request_id").alias("trx_id"), F.lit(RESTOCK).alias("trx_type"),
        F.to_date(F.lit(as_of)).alias("inv_date"), *KEY, F.col("request_qty").alias("unit_qty"),
        F.lit(as_of).cast("timestamp_ntz").alias("trx_timestamp"), F.lit(False).alias("is_deleted"))


def delivered_requests(requests: DataFrame, due_before) -> DataFrame:
    """The distinct requests a :func:`fulfil_restocks` run delivers (to retire them)."""
    return (requests.dropDuplicates(["request_id"])
            .where(F.col("due_at").isNotNull() & (F.col("due_at") <= F.lit(due_before).cast("timestamp_ntz"))
                   & (F.col("request_qty") > 0)))


# DuckDB statements of the same results, used by the tests as independent checks.
LATEST_COUNTS_CTE = """
lc AS (SELECT store_id, item_id, qty_in_stock, qty_on_order, last_updated FROM (
         SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY last_updated DESC,
                  qty_in_stock DESC NULLS LAST, qty_on_order DESC NULLS LAST) AS rn
         FROM inventory_counts) WHERE rn = 1)
"""

LIVE_ENTRIES_CTE = """
dead AS (SELECT DISTINCT trx_id FROM inventory_trx WHERE is_deleted),
live AS (SELECT trx_id, trx_type, inv_date, store_id, item_id, unit_qty, trx_timestamp, false AS is_deleted
         FROM (SELECT *, row_number() OVER (PARTITION BY trx_id ORDER BY trx_timestamp DESC,
                        trx_type DESC, inv_date DESC, store_id DESC, item_id DESC, unit_qty DESC) AS rn
               FROM inventory_trx WHERE NOT is_deleted AND trx_id NOT IN (SELECT trx_id FROM dead))
         WHERE rn = 1)
"""

LEDGER_LIVE_ROWS_SQL = f"WITH {LIVE_ENTRIES_CTE} SELECT * FROM live"

CURRENT_COUNTS_SNAPSHOT_SQL = f"WITH {LATEST_COUNTS_CTE} SELECT * FROM lc"

RECONCILIATION_SQL = f"""
WITH {LIVE_ENTRIES_CTE}, {LATEST_COUNTS_CTE},
l AS (SELECT v.store_id, v.item_id,
             CAST(CASE WHEN i.repl_qty = 1 THEN 6 ELSE i.repl_qty END
                  + sum(CASE WHEN trx_type IN ('Restock', 'TransferIn') THEN unit_qty ELSE 0 END)
                  - sum(CASE WHEN trx_type = 'Sale' THEN unit_qty ELSE 0 END) AS INTEGER) AS ledger_stock,
             CAST(sum(CASE WHEN trx_type = 'Order' THEN unit_qty ELSE 0 END)
                  - sum(CASE WHEN trx_type = 'Restock' THEN unit_qty ELSE 0 END) AS INTEGER) AS ledger_on_order
      FROM live v JOIN item_master i ON v.item_id = i.item_id GROUP BY v.store_id, v.item_id, i.repl_qty)
SELECT coalesce(l.store_id, lc.store_id) AS store_id, coalesce(l.item_id, lc.item_id) AS item_id,
       l.ledger_stock, l.ledger_on_order, lc.qty_in_stock AS counted_stock,
       lc.qty_on_order AS counted_on_order, CAST(lc.qty_in_stock - l.ledger_stock AS INTEGER) AS stock_gap
FROM l FULL OUTER JOIN lc ON l.store_id = lc.store_id AND l.item_id = lc.item_id
"""

REORDER_REQUESTS_SQL = f"""
WITH {LATEST_COUNTS_CTE}
SELECT lc.store_id, lc.item_id, lc.qty_in_stock, i.repl_qty AS request_qty,
       CAST(coalesce(lc.qty_on_order, 0) + i.repl_qty AS INTEGER) AS new_qty_on_order
FROM lc JOIN item_master i ON lc.item_id = i.item_id WHERE lc.qty_in_stock < i.repl_qty
"""

FULFIL_RESTOCKS_SQL = f"""
WITH {LATEST_COUNTS_CTE},
r AS (SELECT DISTINCT ON (request_id) * FROM restock_requests ORDER BY request_id, store_id DESC, item_id DESC,
        request_qty DESC, due_at DESC),
d AS (SELECT store_id, item_id, CAST(sum(request_qty) AS INTEGER) AS restocked FROM r
      WHERE due_at IS NOT NULL AND due_at <= TIMESTAMP '{{due_before}}' AND request_qty > 0 GROUP BY ALL)
SELECT d.store_id, d.item_id, d.restocked, CAST(coalesce(lc.qty_in_stock, 0) + d.restocked AS INTEGER) AS qty_in_stock,
       CAST(greatest(0, coalesce(lc.qty_on_order, 0) - d.restocked) AS INTEGER) AS qty_on_order
FROM d LEFT JOIN lc ON d.store_id = lc.store_id AND d.item_id = lc.item_id
"""

TOMBSTONE_TRANSFERS_SQL = f"""
WITH {LIVE_ENTRIES_CTE},
p AS (SELECT * FROM live WHERE trx_type = 'TransferOut'),
k AS (SELECT CAST(floor({{fraction}} * count(*) + 1e-9) AS BIGINT) AS k FROM p)
SELECT trx_id, trx_type, inv_date, store_id, item_id, unit_qty,
       TIMESTAMP '{{as_of}}' AS trx_timestamp, true AS is_deleted
FROM (SELECT *, row_number() OVER (ORDER BY trx_timestamp, trx_id) AS rn FROM p), k WHERE rn <= k.k
"""
