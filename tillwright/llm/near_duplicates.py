"""Near-duplicate texts: a similarity join of word shingle sets, by recursive splits on shared shingles.

Texts with equal shingle sets are first merged into one set. Each run then walks every set down a path: a
random order of all shingles picks the set's first one, and sets that picked the same one meet in a bucket.
A pair of Jaccard similarity s stays together with chance s at each step. Buckets that are still crowded split
on a further shingle; small ones are compared pair by pair. Runs repeat until the chance of never meeting
falls under one in a thousand, even for pairs at the threshold in buckets of the deepest level.

Inside a bucket all pairs are compared as a product of 0/1 matrices, and only totals leave the task: the links
of each set, and the set that leads its group. Buckets with more sets or longer ones than a task should hold
are cut into blocks, and each pair of blocks is a task of its own, so no link is lost and no task grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.texts import mix, per_text, shingles, slices, small_batches, staged, words
from tillwright.operators.dims import bounded_broadcast

WORDS = 5                  # of a shingle
SIMILARITY = 0.8           # least Jaccard similarity of a link
DEPTH = 3                  # splits of a crowded bucket at most
MISSED = 1e-3              # chance that a pair at the threshold never meets
CROWDED = 200              # sets in a bucket that splits further
BLOCK_SETS = 1000          # sets that a task compares with as many others
BLOCK_SHINGLES = 4_000_000


def runs_needed(similarity: float = SIMILARITY, missed: float = MISSED, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with chance 1 - ``missed`` in the deepest buckets."""
    return int(np.ceil(np.log(missed) / np.log(1 - similarity ** depth)))


def _sketches(docs: DataFrame, n_orders: int, width: int) -> DataFrame:
    """Key of each text's shingle set, its size, and its first shingle in each of ``n_orders`` random orders."""
    factors = mix(np.arange(1, n_orders + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                values, counts = shingles(*words(part), width)
                firsts = np.empty((len(part), n_orders), np.int32)
                for k, factor in enumerate(factors):
                    picked = per_text(np.minimum, values * factor, counts)
                    firsts[:, k] = (picked >> np.uint64(32)).astype(np.uint32).view(np.int32)
                low, high = (per_text(np.add, mix(values + np.uint64(salt)), counts).view(np.int64) for salt in (1, 2))
                offsets = pa.array(np.arange(len(part) + 1) * n_orders, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(start, len(part)), pa.array(low), pa.array(high), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(firsts.reshape(-1)))],
                    ["id", "low", "high", "size", "firsts"])

    return docs.mapInArrow(sketch, f"id {docs.schema['id'].dataType.simpleString()}, low long, high long, "
                                   "size long, firsts array<int>")


def _paths(sets: DataFrame, n_runs: int) -> DataFrame:
    """A row for each set and run, with the bucket keys of the successive splits."""
    run = F.explode(F.sequence(F.lit(0), F.lit(n_runs - 1)))
    rows = sets.select("set_id", "size", "firsts", run.alias("run"))
    key = F.col("run").cast("long")
    for level in range(1, DEPTH + 1):
        key = F.xxhash64(key, F.get("firsts", F.col("run") + (level - 1) * n_runs))
        rows = rows.withColumn(f"key{level}", key)
        key = F.col(f"key{level}")
    return rows.drop("firsts")


def _settle(paths: DataFrame) -> DataFrame:
    """Final bucket of each set and run: the first level at which its bucket isn't crowded, or the last."""
    bucket = F.col(f"key{DEPTH}")
    for level in range(DEPTH - 1, 0, -1):
        crowd = paths.groupBy(f"key{level}").agg(F.count("*").alias(f"n{level}")).where(F.col(f"n{level}") > CROWDED)
        paths = paths.join(crowd, f"key{level}", "left")
        bucket = F.when(F.col(f"n{level}").isNull(), F.col(f"key{level}")).otherwise(bucket)
    return paths.select("set_id", "size", bucket.alias("key"))


def _meetings(settled: DataFrame) -> DataFrame:
    """The buckets of each set that hold others too; of buckets with the same members only one stays."""
    buckets = settled.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("total"),
                                         F.bit_xor(F.xxhash64("set_id")).alias("members")).where("n > 1")
    kept = F.min("key").over(Window.partitionBy("n", "total", "members"))
    return settled.join(buckets.withColumn("bucket", kept), "key") \
        .select("set_id", "bucket", "n", "total").distinct()


def _overlaps(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of shared values of each two of ``n`` sets."""
    names, column, held = np.unique(values, return_inverse=True, return_counts=True)
    shared = held[column] > 1
    column, owner = (np.cumsum(held > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((n, n), np.float32)
    step = max(256, 4_000_000 // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        lo, hi = np.searchsorted(column, (first, first + step))
        held_by = np.zeros((n, min(step, column[hi - 1] - first + 1)), np.float32)
        held_by[owner[lo:hi], column[lo:hi] - first] = 1
        out += held_by @ held_by.T
    return out


def _leaders(linked: np.ndarray) -> np.ndarray:
    """Index of the first member of the connected group of each row of a symmetric link matrix."""
    leader = np.full(len(linked), -1)
    for start in range(len(linked)):
        if leader[start] < 0:
            reached = new = np.arange(len(linked)) == start
            while new.any():
                new = linked[new].any(axis=0) & ~reached
                reached = reached | new
            leader[reached] = start
    return leader


def _comparer(similarity: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("set_id")
        sets, block = table["set_id"].to_numpy(), table["block"].to_numpy()
        data = table["shingles"].to_pylist()
        size = np.array([len(x) // 4 for x in data])
        owner = np.repeat(np.arange(len(sets)), size)
        both = _overlaps(np.frombuffer(b"".join(data), np.uint32), owner, len(sets))
        linked = both >= similarity * (size[:, None] + size - both) - 1e-3
        np.fill_diagonal(linked, False)
        if table["a"][0] != table["b"][0]:
            linked &= block[:, None] != block
        # a pair that also meets in a bucket of a lower key is counted there
        here, other = table["bucket"][0].as_py(), table["buckets"].to_pylist()
        earlier = {key: k for k, key in enumerate(sorted({x for row in other for x in row if x < here}))}
        meets = np.zeros((len(sets), len(earlier)), np.float32)
        for k, row in enumerate(other):
            meets[k, [earlier[x] for x in row if x < here]] = 1
        counted = linked & (meets @ meets.T == 0)
        return pa.table({"set_id": sets, "links": counted.sum(axis=1), "leader": sets[_leaders(linked)]})

    return compare


def link_sets(docs: DataFrame, meetings: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links of each set and the leader of its group, from each pair of blocks of each bucket."""
    needed = meetings.groupBy("set_id").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))

    def content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                values, counts = shingles(*words(part), width)
                short = (values >> np.uint64(32)).astype(np.uint32)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts) * 4]), pa.int64())
                held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part),
                                                        [None, offsets.buffers()[1], pa.py_buffer(short)])
                yield pa.RecordBatch.from_arrays([batch["id"].slice(start, len(part)), held.cast(pa.binary())],
                                                 ["set_id", "shingles"])

    wanted = docs.join(bounded_broadcast(needed.select(F.col("set_id").alias("id"))), "id", "left_semi")
    held = wanted.mapInArrow(content, "set_id long, shingles binary").dropDuplicates(["set_id"])
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    rows = meetings.withColumn("blocks", blocks) \
        .withColumn("block", F.pmod(F.xxhash64("set_id", "bucket"), F.col("blocks")).cast("int")) \
        .join(needed, "set_id").join(held, "set_id") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("bucket", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                "block", "set_id", "buckets", "shingles")
    return rows.groupBy("bucket", "a", "b").applyInArrow(_comparer(similarity),
                                                         "set_id long, links long, leader long")


def connected_groups(edges: DataFrame) -> DataFrame:
    """Smallest member of the connected group of each node of ``edges`` (``node``, ``leader``)."""
    both = staged(edges.union(edges.select("leader", "node")).distinct(), "group-edges")
    labels = staged(both.groupBy("node").agg(F.least("node", F.min("leader")).alias("label")), "group-labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("leader"), "label"), "leader") \
            .groupBy("node").agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"),
                                                 F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        new = staged(lower.join(jump, "label").select("node", "old", F.least("label", "far").alias("label")),
                     "group-labels")
        labels = new.select("node", "label")
        if new.where("label < old").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WORDS,
                          similarity: float = SIMILARITY) -> DataFrame:
    """Group of each document: those linked by texts of at least ``similarity``, directly or through others.

    Returns a row for each row of ``docs``: ``doc_id``, ``class_id`` (the smallest id of its group), ``text_id``
    (the smallest id with the same set of shingles) and ``n_links`` (other such sets that it is similar to).
    A text of fewer than ``width`` words is only like those of the same words. NULL, empty and wordless texts
    are like no other. Ids must be whole numbers; rows with a NULL id get a NULL group.
    """
    n_runs = runs_needed(similarity)
    docs = small_batches(docs).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = staged(_sketches(docs, n_runs * DEPTH, width), "shingle-sketches")
    firsts = sketches.where("size > 0").groupBy("low", "high").agg(F.min("id").alias("set_id"))
    known = staged(sketches.join(firsts, ["low", "high"], "left").select("id", "set_id", "size", "firsts"),
                   "shingle-sets")
    sets = known.where("id = set_id").dropDuplicates(["set_id"])
    meetings = staged(_meetings(_settle(_paths(sets, n_runs))), "shingle-meetings")
    links = staged(link_sets(docs, meetings, width, similarity), "shingle-links")
    groups = connected_groups(links.where("leader < set_id").select(F.col("set_id").alias("node"), "leader"))
    totals = links.groupBy("set_id").agg(F.sum("links").alias("n_links")).where("n_links > 0")
    return known.select("id", "set_id") \
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .join(totals, "set_id", "left") \
        .select(F.col("id").alias("doc_id"), F.coalesce("label", "set_id", "id").alias("class_id"),
                F.coalesce("set_id", "id").alias("text_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without their near copies: of each group the one with the smallest id stays.

    Of rows that repeat an id one stays; rows with a NULL id all stay.
    """
    groups = staged(near_duplicate_groups(docs), "document-groups")
    copies = groups.where("doc_id > class_id").select("doc_id").distinct()
    kept = docs.join(bounded_broadcast(copies), "doc_id", "left_anti").select(docs.columns)
    repeated = bounded_broadcast(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns) \
        .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))
