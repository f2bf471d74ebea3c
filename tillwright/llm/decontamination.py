"""Benchmark passages inside documents, found by shared q-grams and confirmed by alignment.

Texts are compared by their letters and digits, lower-cased, with one space between words. An item of m bytes
within k edits of some passage shares at least m - q + 1 - k q of its q-grams with it, on diagonals (place in
the text less place in the item) at most k apart. So hits are counted in overlapping bands of diagonals, and
only bands with enough hits are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.texts import ALPHANUMERIC, slices, small_batches, staged, text_bytes
from tillwright.operators.dims import bounded_broadcast

GRAM = 12                  # bytes of a q-gram: eight and four, read as whole numbers
EDITS = 0.05               # share of an item's length that may differ
BLOCK_CHARS = 8_000_000    # of benchmark text that a task searches for at once
FILTER_BITS = 22


def plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compared bytes of all texts, each followed by a space; where each text starts; each byte's place in the original."""
    data, starts = text_bytes(pc.binary_join_element_wise(pc.fill_null(pc.utf8_lower(texts), ""), " ", ""))
    kept = ALPHANUMERIC[data]
    gap = ~kept
    gap[1:] &= kept[:-1]
    gap[starts[:-1]] = False
    at = np.flatnonzero(kept | gap)
    return np.where(kept[at], data[at], 32).astype(np.uint8), np.searchsorted(at, starts), at


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for the q-gram that starts at each byte."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    head = np.ndarray((n,), "<u8", data, 0, (1,))
    tail = np.ndarray((n,), "<u4", data, 8, (1,))
    return head * np.uint64(0x9E3779B97F4A7C15) + tail * np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Items:
    """Benchmark items prepared for the search."""

    ids: list
    texts: list[bytes]
    budget: np.ndarray     # edits allowed
    needed: np.ndarray     # q-grams shared at least
    codes: np.ndarray      # sorted codes of all q-grams, with the item and place of each
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray       # filter: whether any code has these leading bits


def prepare(ids: list, texts: pa.Array, edits: float = EDITS) -> Items:
    data, starts, _ = plain(texts)
    items = [bytes(data[a:b]).strip() for a, b in zip(starts, starts[1:], strict=False)]
    length = np.array([len(x) for x in items], np.int64)
    budget = np.minimum((length * edits).astype(np.int64), np.maximum(length - GRAM, 0) // GRAM)
    codes = [grams(np.frombuffer(x, np.uint8)) for x in items]
    item = np.repeat(np.arange(len(items)), [len(x) for x in codes])
    place = np.concatenate([np.arange(len(x)) for x in codes]) if codes else np.zeros(0, np.int64)
    codes = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
    order = np.argsort(codes, kind="stable")
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[codes >> np.uint64(64 - FILTER_BITS)] = True
    return Items(ids, items, budget, length - GRAM + 1 - budget * GRAM, codes[order], item[order], place[order], seen)


def align(item: bytes, region: bytes, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn a passage of ``region`` into ``item``, with its start and end; None beyond the budget."""
    at = region.find(item)
    if at >= 0:
        return 0, at, at + len(item)
    text = np.frombuffer(region, np.uint8)
    steps = np.arange(len(text) + 1)
    cost, start = np.zeros(len(text) + 1, np.int64), steps.copy()
    for k, byte in enumerate(item):
        new = np.empty_like(cost)
        new[0] = k + 1
        match = cost[:-1] + (text != byte)
        drop = cost[1:] + 1
        new[1:] = np.minimum(match, drop)
        origin = np.concatenate([[0], np.where(match <= drop, start[:-1], start[1:])])
        run = np.minimum.accumulate(new - steps)  # bytes of the text that the item lacks
        source = np.maximum.accumulate(np.where(new - steps == run, steps, 0))
        cost, start = run + steps, origin[source]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return (int(cost[end]), int(start[end]), end) if cost[end] <= budget else None


def find_items(items: Items, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of each confirmed passage; start and end count the text's characters."""
    data, starts, origin = plain(texts)
    codes = grams(data)
    at = np.flatnonzero(items.seen[codes >> np.uint64(64 - FILTER_BITS)])
    lo, hi = (np.searchsorted(items.codes, codes[at], side) for side in ("left", "right"))
    times = hi - lo
    at, first = np.repeat(at, times), np.repeat(lo - np.cumsum(times) + times, times)
    post = first + np.arange(len(at))
    item, diagonal = items.item[post], at - items.place[post]
    owner = np.searchsorted(starts, at, "right") - 1
    inside = at + GRAM <= starts[owner + 1]
    item, diagonal, owner = item[inside], diagonal[inside], owner[inside]
    half = items.budget[item] + 1
    found: dict[tuple[int, int, int, int], tuple] = {}
    for shift in (0, 1):  # bands twice as wide as the drift of a match, the second set moved by half a band
        band = (diagonal + len(data) + shift * half) // (2 * half)
        key = np.stack([owner, item, band], axis=1)
        bands, back, hits = np.unique(key, axis=0, return_inverse=True, return_counts=True)
        low = np.full(len(bands), len(data))
        np.minimum.at(low, back.reshape(-1), diagonal)
        for (text, which, _), near in zip(bands[hits >= items.needed[bands[:, 1]]],
                                          low[hits >= items.needed[bands[:, 1]]], strict=True):
            budget, body = int(items.budget[which]), items.texts[which]
            begin = max(int(starts[text]), int(near) - budget)
            stop = min(int(starts[text + 1]), int(near) + len(body) + 3 * budget + 2)
            match = align(body, bytes(data[begin:stop]), budget)
            if match:
                edits, a, b = match
                found.setdefault((int(text), int(which), begin + a), (begin + b, edits))
    if not found:
        return []
    raw, offsets = text_bytes(pc.binary_join_element_wise(pc.fill_null(pc.utf8_lower(texts), ""), " ", ""))
    out = []
    for (text, which, a), (b, edits) in sorted(found.items()):
        begin, end = int(origin[a]), int(origin[b - 1]) + 1
        before = len(bytes(raw[offsets[text]:begin]).decode("utf-8", "ignore"))
        out.append((text, which, before, before + len(bytes(raw[begin:end]).decode("utf-8", "ignore")), edits))
    return out


def leaked_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", edits: float = EDITS) -> DataFrame:
    """Passages of ``docs`` that repeat a whole benchmark item with few edits.

    Returns ``doc_id``, ``item_id``, ``start``, ``end`` (characters of the document's text) and ``edits``. The
    benchmark is searched in blocks of a fixed size. Items of fewer than 12 letters, digits and spaces can't
    prove a leak and match nothing, nor do NULL and empty texts. Repeated rows are reported as often as they occur.
    """
    docs = small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {items.schema['item_id'].dataType.simpleString()}, start int, end int, edits int")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = total // BLOCK_CHARS + 1
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        column = rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string())
        sought = prepare(rows["item_id"].to_pylist(), column, edits)

        def search(batches: Iterator[pa.RecordBatch], sought: Items = sought) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, part in slices(batch["text"]):
                    if hits := find_items(sought, part):
                        which = [start + hit[0] for hit in hits]
                        named = pa.array([sought.ids[hit[1]] for hit in hits])
                        rest = [pa.array([hit[k] for hit in hits], pa.int32()) for k in (2, 3, 4)]
                        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(which)), named, *rest],
                                                         ["doc_id", "item_id", "start", "end", "edits"])

        part = docs.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items repeated in the documents, with their places."""
    return leaked_passages(spark.read.parquet(f"{tables}/documents.parquet"),
                           spark.read.parquet(f"{tables}/benchmark.parquet"))


def drop_leaking(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item; rows with a NULL id stay."""
    leaks = staged(leaked_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet")), "leaks")
    return docs.join(bounded_broadcast(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)
