"""Near-duplicate texts by SimHash fingerprints, with pigeonring filtering of the candidates.

A fingerprint has 64 bits, and texts are linked whose fingerprints differ in at most 4. The bits lie on a ring of five
segments. If all differences sum to at most 4, then from some segment on every chain of 1, 2, 3 and 4 consecutive
segments holds at most its proportional share of them: none, 1, 2 and 3. So that first segment is equal, and of the
next two, cut in halves, two halves are equal as well. Fingerprints meet where they share such bits; each chain that
exceeds its share prunes more of them, and what is left at the fifth segment passed the full comparison.

Only what connects a group leaves a task, never all its pairs, and crowded meeting places are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwright.llm.near_duplicates import connected_groups
from tillwright.llm.skew import join_distinct
from tillwright.llm.texts import small_batches, staged
from tillwright.operators.dims import bounded_broadcast

WORDS = 4                  # of a shingle
SEED = 42                  # of the shingles' hashes
DIFFERENCES = 4            # bits in which linked fingerprints differ at most
BITS = 64
BLOCK = 4000               # fingerprints of a meeting place that a task compares with as many others
HASHES = 100_000           # shingles counted at once


def fingerprint(text: str | None, width: int = WORDS) -> int:
    """SimHash of a text's word shingles, repeats included: the bits set in more than half of their hashes.

    Only A-Z are lower-cased, and words end at ASCII white space. A shorter text is one shingle; one without words has
    fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    last = min(width, len(words)) - 1
    begins, ends = begins[:len(words) - last].tolist(), ends[last:].tolist()
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(begins), HASHES):
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins[k:k + HASHES], ends[k:k + HASHES], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(begins), bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame, width: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), width) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ring(differences: int = DIFFERENCES) -> list[tuple[list[int], list[int]]]:
    """For each segment: masks of the chains that start there, and of the bits to meet by.

    There is one segment more than differences. The shortest chain that may hold 2 differences has three segments; its
    last two are cut into halves, and each two halves with the first segment are a place to meet.
    """
    cuts = [round(k * BITS / (differences + 1)) for k in range(differences + 2)]
    span = lambda lo, hi: (1 << hi) - (1 << lo)
    segments = [span(lo, hi) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    out = []
    for start in range(len(segments)):
        order = [(start + k) % len(segments) for k in range(len(segments))]
        chains = [sum(segments[k] for k in order[:n]) for n in range(1, len(order) + 1)]
        halves = []
        for k in order[1:3]:
            middle = (cuts[k] + cuts[k + 1]) // 2
            halves += [span(cuts[k], middle), span(middle, cuts[k + 1])]
        out.append((chains, [segments[start] | a | b for a, b in combinations(halves, 2)]))
    return out


def _chained(one: np.uint64, others: np.ndarray, chains: np.ndarray) -> np.ndarray:
    """Places of the fingerprints that keep to the budget of every chain, the longest being the whole ring."""
    differing, places = others ^ one, np.arange(len(others))
    for length, chain in enumerate(chains, 1):
        within = np.bitwise_count(differing & chain) <= length * (len(chains) - 1) // len(chains)
        differing, places = differing[within], places[within]
    return places


def _connect(prints: np.ndarray, chains: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect those that are linked directly or through others: each with the first of its group.

    Whoever has joined a group is compared only with those that have not joined any.
    """
    alone = np.unique(prints)
    while len(alone) > 1:
        leader, alone = alone[0], alone[1:]
        waiting = [leader]
        while waiting and len(alone):
            places = _chained(waiting.pop(), alone, chains)
            if len(places):
                yield from ((member, leader) for member in alone[places])
                waiting.extend(alone[places])
                alone = np.delete(alone, places)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``node``, ``leader``) that connect all distinct fingerprints within reach of each other."""
    places = ring()
    masks = [(start, _signed(mask)) for start, (_, meeting) in enumerate(places) for mask in meeting]
    chains = [np.array(own, np.uint64) for own, _ in places]
    starts = [start for start, _ in masks]
    keys = F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(mask)) for _, mask in masks])).alias("place", "bits")
    met = prints.select("print", keys)
    crowds = staged(met.groupBy("place", "bits").count().where(F.col("count") > BLOCK)
                    .select("place", "bits", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "crowded-prints")
    own = F.pmod(F.xxhash64("print"), F.coalesce("blocks", F.lit(1))).cast("int")
    blocks = met.join(bounded_broadcast(crowds), ["place", "bits"], "left").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))) \
        .groupBy("place", "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")) \
        .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1).select("place", "prints")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["prints"]
            values, offsets = held.flatten().to_numpy().view(np.uint64), held.offsets.to_numpy() - held.offsets[0].as_py()
            found = [pair for place, lo, hi in zip(batch["place"].to_pylist(), offsets, offsets[1:], strict=False)
                     for pair in _connect(values[lo:hi], chains[starts[place]])]
            both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["node", "leader"])

    return blocks.mapInArrow(link, "node long, leader long").distinct()


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WORDS) -> DataFrame:
    """Fingerprint of each document, and the smallest id among all those linked to it directly or through others.

    Returns a row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.
    NULL, empty and wordless texts have fingerprint 0 and are linked like others. Ids must be whole numbers; a row with
    a NULL id can link others but isn't the smallest, so a group of such rows alone has no id.
    """
    docs = small_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = staged(_fingerprints(docs, width), "fingerprints")
    prints = staged(known.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = staged(fingerprint_links(prints), "fingerprint-links")
    groups = connected_groups(links).withColumnRenamed("node", "print")
    joined = staged(prints.join(groups, "print"), "linked-fingerprints")  # all others are their own group
    firsts = joined.groupBy("label").agg(F.min("first").alias("component_id"))
    grouped = join_distinct(joined, firsts, "label").select("print", "component_id")
    components = staged(prints.join(joined, "print", "left_anti").select("print", F.col("first").alias("component_id"))
                        .unionByName(grouped), "fingerprint-groups")
    return join_distinct(known, components, "print") \
        .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return fingerprint_groups(spark.read.parquet(f"{tables}/documents.parquet"))
