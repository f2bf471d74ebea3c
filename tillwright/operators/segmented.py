"""Order-dependent replay that stays parallel when one key holds much of the data.

The inventory rules make each scan depend on the state left by the previous
scan of its (store, item) key.  Hashing by key would send a very hot key to
one task, so the rows are instead cut into ordered segments of the full sort
order (key, then scan order) at cut points sampled from the data; a hot key
spans many segments.  Every segment is folded in parallel, starting from the
key's opening.  A segment that continues a key from the previous segment
(at most one per segment boundary) is then folded again from the final state
of its predecessor, repeatedly, until those boundary states stop changing:
the result is exact.  Trajectories from different starting states merge
quickly (stock is lifted back to one unit, a full delivery empties the
order), so two short passes over the continued segments usually suffice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright.operators import inventory as inv
from tillwright.session import new_work_dir

# Sampled rows per segment used to place the cut points.
SAMPLE_PER_SEGMENT = 64


def _order_key(period: bool) -> Column:
    parts = [F.col("store_id"), F.col("item_id")]
    if period:
        parts.append(F.datediff(F.col("period"), F.lit("1970-01-01").cast("date")))
    parts += [F.unix_micros("arrival_ts"), F.col("scan_id"), -F.col("unit_qty")]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def _cut_literal(row, schema: T.StructType) -> Column:
    return F.struct(*[F.lit(row[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def _segment_of(key: Column, cuts: list, schema: T.StructType) -> Column:
    """Index of the segment holding ``key``: the number of cut points at or below it."""
    lits = [_cut_literal(c, schema) for c in cuts]

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key >= lits[mid - 1], build(mid, hi)).otherwise(build(lo, mid - 1))

    return build(0, len(cuts))


def _state(row) -> tuple:
    return (row["qty_in_stock"], row["qty_on_order"])


def replay_segmented(rows: DataFrame, period: str | None = None, segments: int | None = None) -> DataFrame:
    """Exact ledger replay of prepared rows (see ``inventory.replay``), parallel within hot keys."""
    spark = rows.sparkSession
    n = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = rows.select(*inv.replay_columns(rows, period)).withColumn("_k", _order_key(bool(period)))
    key_schema = prepared.schema["_k"].dataType
    # The rows feed several passes; keep them so the sources are read once.
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    total = prepared.count()
    if total == 0:
        prepared.unpersist()
        return spark.createDataFrame([], inv.REPLAY_SCHEMA)
    fraction = min(1.0, SAMPLE_PER_SEGMENT * n / total)
    sample = [r[0] for r in prepared.select("_k").sample(False, fraction, seed=7).orderBy("_k").collect()]
    cuts = []
    for i in range(1, n):
        c = sample[min(len(sample) - 1, i * len(sample) // n)] if sample else None
        if c is not None and (not cuts or c != cuts[-1]):
            cuts.append(c)
    parted = prepared.withColumn("_part", _segment_of(F.col("_k"), cuts, key_schema).cast("int"))

    def run(df: DataFrame, starts: dict, emit_entries: bool) -> DataFrame:
        return (df.repartition(n, "_part").sortWithinPartitions("_part", "_k")
                .mapInPandas(inv.fold_segments(starts, emit_entries), inv.PASS_SCHEMA))

    # Pass 1: every segment from its key's opening; written out to cut the lineage.
    first_path = new_work_dir(spark, "ledger-pass")
    run(parted, {}, True).write.mode("overwrite").parquet(first_path)
    first = spark.read.schema(inv.PASS_SCHEMA).parquet(first_path)
    summaries = first.where(F.col("_summary").isNotNull()).collect()
    firsts = {r["_part"]: r for r in summaries if r["_summary"] in ("first", "both")}
    lasts = {r["_part"]: r for r in summaries if r["_summary"] in ("last", "both")}
    parts = sorted(firsts)
    links = {}
    for prev, part in zip(parts, parts[1:]):
        a, b = lasts[prev], firsts[part]
        if (a["store_id"], a["item_id"]) == (b["store_id"], b["item_id"]):
            links[(part, b["store_id"], b["item_id"])] = (prev, a["store_id"], a["item_id"])
    if not links:
        prepared.unpersist()
        return first.where(F.col("_summary").isNull()).select(*inv.REPLAY_SCHEMA.names)

    finals = {(r["_part"], r["store_id"], r["item_id"]): _state(r) for r in summaries}
    # A segment's scans are numbered on from all segments of its key before it.
    sizes = {(r["_part"], r["store_id"], r["item_id"]): r["_rows"] for r in summaries}
    before = {}
    for seg, prev in links.items():
        before[seg] = before.get(prev, 0) + sizes[prev]
    continued = spark.createDataFrame([(p, s, i) for p, s, i in links],
                                      "_part int, store_id long, item_id long")
    hot = parted.join(F.broadcast(continued), ["_part", *inv.KEY], "left_semi")
    while True:  # each pass settles at least one more segment
        starts = {seg: (*finals[prev], before[seg]) for seg, prev in links.items()}
        redo = run(hot, starts, False).where(F.col("_summary").isNotNull()).collect()
        new = {(r["_part"], r["store_id"], r["item_id"]): _state(r) for r in redo}
        changed = any(finals.get(k) != v for k, v in new.items())
        finals.update(new)
        if not changed:
            break
    starts = {seg: (*finals[prev], before[seg]) for seg, prev in links.items()}
    fixed_path = new_work_dir(spark, "ledger-fixed")
    run(hot, starts, True).where(F.col("_summary").isNull()).write.mode("overwrite").parquet(fixed_path)
    prepared.unpersist()
    fixed = spark.read.schema(inv.PASS_SCHEMA).parquet(fixed_path)
    kept = first.where(F.col("_summary").isNull()).join(F.broadcast(continued), ["_part", *inv.KEY], "left_anti")
    return kept.select(*inv.REPLAY_SCHEMA.names).unionByName(fixed.select(*inv.REPLAY_SCHEMA.names))
