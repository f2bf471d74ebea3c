"""Vectors as short codes: each part of a vector becomes the number of the nearest entry of that part's codebook.

Components are whole numbers, so codes and errors are exact and the same on every run. The nearest entry is found with
fixed pivots: each part's distance to a few of them is measured once and stored. In every round, those distances and the
pivots' distances to the current entries give a lower bound for each entry. Entries are tried from the least bound on,
and no longer once the bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.skew import join_distinct
from tillwright.llm.texts import staged

SCALE = 256                # whole numbers for each unit of a component
PARTS = 16                 # of a vector
ENTRIES = 64               # of each part's codebook
ROUNDS = 2                 # in which entries move to the middle of their parts
PIVOTS = 4                 # of each part's place
LARGEST = 1 << 19          # components of this size or more would make squares overflow
WAVES = (2, 8, 24)         # entries tried before the bounds are looked at again
SLACK = 1e-6               # of the stored distances, for rounding
SLICE = 8192               # vectors compared at once


@dataclass
class Codebooks:
    """Entries of all parts, [part, entry, component], and the fixed pivots, [part, pivot, component]."""

    entries: np.ndarray
    pivots: np.ndarray

    @property
    def digest(self) -> str:
        """SHA-256 of all components, by part, entry and position, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.reshape(-1).tolist())).encode()).hexdigest()


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Distance of each row of ``one`` to each of ``other``."""
    return np.sqrt(((one[:, None] - other[None]).astype(np.float64) ** 2).sum(axis=2))


def far_apart(entries: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of one part's entries, each the farthest from those chosen before it."""
    chosen = [0]
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(_distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen[:len(entries)]]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part (the first of equally near ones), and its squared distance.

    ``to_pivots`` holds the distance of each part to each pivot.
    """
    from_pivots = _distances(pivots, entries)
    bound = np.zeros((len(parts), len(entries)))
    for near, far in zip(to_pivots.T.astype(np.float64), from_pivots, strict=True):
        np.maximum(bound, np.abs(near[:, None] - far) - SLACK * (near[:, None] + far), out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.zeros(len(parts), np.int64)
    rows, start = np.arange(len(parts)), 0
    for stop in (*WAVES, len(entries)):
        stop = min(stop, len(entries))
        if start == stop or not len(rows):
            break
        tried = order[rows, start:stop]
        distance = ((parts[rows, None] - entries[tried]) ** 2).sum(axis=2)
        least = distance.min(axis=1)
        first = np.where(distance == least[:, None], tried, len(entries)).min(axis=1)
        better = (least < best[rows]) | ((least == best[rows]) & (first < found[rows]))
        best[rows[better]], found[rows[better]] = least[better], first[better]
        start = stop
        if start < len(entries):
            rows = rows[bound[rows, order[rows, start]] ** 2 <= best[rows]]
    return found, best


def _numbers(column: pa.Array, n_parts: int) -> np.ndarray:
    """The vectors of a list column as [vector, part, component]."""
    return column.flatten().to_numpy().reshape(len(column), n_parts, -1) if len(column) else np.zeros((0, n_parts, 1))


def _lists(values: np.ndarray, n: int) -> pa.Array:
    """``n`` lists of equal length from all values in order."""
    width = values.size // max(n, 1)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(values.reshape(-1)))


def _assign(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of a batch: its start, its vectors, and the entry and squared distance of each part."""
    n_parts = len(books.entries)
    for start in range(0, len(batch), SLICE):
        part = batch.slice(start, SLICE)
        vectors = _numbers(part["numbers"], n_parts).astype(np.int64)
        to_pivots = _numbers(part["to_pivots"], n_parts)
        found = [nearest_entries(vectors[:, k], to_pivots[:, k], books.entries[k], books.pivots[k]) for k in range(n_parts)]
        yield start, vectors, np.stack([x[0] for x in found], 1), np.stack([x[1] for x in found], 1)


def whole_numbers(vectors: DataFrame, vec_id: str, vector: str, n_parts: int, scale: int) -> DataFrame:
    """``id`` and ``numbers`` of all vectors that can be coded, with all their columns as ``row``."""
    value = F.col("value")
    rows = vectors.select(F.struct("*").alias("row"), F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("value")) \
        .where((F.size(value) > 0) & (F.size(value) % n_parts == 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))
    width = rows.groupBy(F.size(value).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size(value) == (width["width"] if width else 0)) \
        .select("row", "id", F.transform(value, lambda x: F.floor(x * scale).cast("int")).alias("numbers"))


def fit_codes(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", n_parts: int = PARTS,
              n_entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, Codebooks]:
    """Code of each vector, and the codebooks.

    Components are multiplied by ``scale`` and rounded down. Codebooks start as the parts of the ``n_entries`` vectors of
    smallest id. In each round every entry moves to the mean of the parts nearest to it, rounded down; unused ones stay.

    Returns the rows of ``vectors`` as ``row``, with ``entries`` (the number of each part's entry) and ``error`` (the
    squared distances, summed). Left out are vectors that are NULL, hold NULL, non-finite or huge components (from
    ``LARGEST`` on), can't be cut into equal parts, or are of another length than most. Repeated rows all count; a NULL
    id comes after all others.
    """
    known = whole_numbers(vectors, vec_id, vector, n_parts, scale)
    first = known.orderBy(F.col("id").asc_nulls_last(), "numbers").limit(n_entries).select("numbers").toArrow()["numbers"]
    entries = _numbers(first.combine_chunks(), n_parts).astype(np.int64).swapaxes(0, 1)
    books = Codebooks(entries, np.array([far_apart(own, PIVOTS) for own in entries]))

    @F.arrow_udf("array<float>")
    def to_pivots(numbers: pa.Array) -> pa.Array:
        parts = _numbers(numbers, n_parts).swapaxes(0, 1).astype(np.int64)
        far = [_distances(own, pivots) for own, pivots in zip(parts, books.pivots, strict=True)]
        return _lists(np.stack(far, 1).astype(np.float32), len(numbers))

    rows = staged(known.withColumn("to_pivots", to_pivots("numbers")), "vector-numbers")
    for _ in range(rounds if len(first) else 0):
        def total(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
            for batch in batches:
                for _, parts, found, _ in _assign(batch, books):
                    for k in range(n_parts):
                        np.add.at(sums[k], found[:, k], parts[:, k])
                        counts[k] += np.bincount(found[:, k], minlength=counts.shape[1])
            place = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), pa.array(counts.reshape(-1)[place]), _lists(sums.reshape(counts.size, -1)[place], len(place))],
                ["place", "n", "sums"])

        sums = rows.select("numbers", "to_pivots").mapInArrow(total, "place long, n long, sums array<long>")
        moved = sums.select("place", "n", F.posexplode("sums")).groupBy("place", "pos") \
            .agg(F.sum("n").alias("n"), F.sum("col").alias("total")).toArrow()
        entries = books.entries.reshape(-1, books.entries.shape[2]).copy()
        entries[moved["place"].to_numpy(), moved["pos"].to_numpy()] = moved["total"].to_numpy() // moved["n"].to_numpy()
        books = Codebooks(entries.reshape(books.entries.shape), books.pivots)

    @F.arrow_udf("struct<entries: array<int>, error: long>")
    def coded(numbers: pa.Array, to_pivots: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([numbers, to_pivots], ["numbers", "to_pivots"])
        found = [(own.astype(np.int32), far.sum(axis=1)) for _, _, own, far in _assign(batch, books)] \
            or [(np.zeros((0, n_parts), np.int32), np.zeros(0, np.int64))]
        own, error = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.StructArray.from_arrays([_lists(own, len(batch)), pa.array(error)], ["entries", "error"])

    return rows.select("row", coded("numbers", "to_pivots").alias("coded")).select("row", "coded.*"), books


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Code and error of each embedding, with the error of all that share its label."""
    coded, books = fit_codes(spark.read.parquet(f"{tables}/embeddings.parquet"))
    digits = F.transform("entries", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    label = F.coalesce(F.col("row.label").cast("string"), F.lit("none"))
    codes = staged(coded.select("row.vec_id", F.array_join(digits, "").alias("code"), "error", label.alias("label")), "vector-codes")
    totals = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return join_distinct(codes, totals, "label") \
        .select("vec_id", "code", "error", "label_error", F.lit(books.digest).alias("codebooks_sha256"))
