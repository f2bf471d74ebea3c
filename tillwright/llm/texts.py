"""Array kernels shared by the corpus operators: the bytes, words and word hashes of many texts at once.

All functions take Arrow string arrays as Spark hands them to Arrow functions. They work on slices of
about one megabyte of text, so that memory stays bounded whatever the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwright.session import new_work_dir

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

# Bytes of a letter or digit; every byte of a character beyond ASCII counts as a letter.
LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
ALPHANUMERIC = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand rows to Python in batches of a few megabytes, however long their texts."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array into slices of about ``limit`` bytes; a longer text comes alone.

    After each slice, memory that Arrow no longer uses goes back to the system, which the other workers share.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield start, texts.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the start of each (with the total as last entry)."""
    wide = pa.large_binary() if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) \
        else pa.large_string()
    texts = (pc.fill_null(texts, "") if texts.null_count else texts).cast(wide)
    starts = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) \
        else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = factors.cumprod(dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Runs:
    """Runs of chosen bytes: where each begins and ends, and the first run of each text (total last)."""

    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def runs(mask: np.ndarray, starts: np.ndarray) -> Runs:
    """Maximal runs of true bytes that don't cross from one text into the next."""
    if not len(mask):
        return Runs(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64))
    inner = starts[(starts > 0) & (starts < len(mask))]
    opens, closes = mask.copy(), mask.copy()
    opens[1:] &= ~mask[:-1]
    closes[:-1] &= ~mask[1:]
    opens[inner] = mask[inner]
    closes[inner - 1] = mask[inner - 1]
    begin = np.flatnonzero(opens)
    return Runs(begin, np.flatnonzero(closes) + 1, np.searchsorted(begin, starts))


class Hasher:
    """Hashes of byte ranges of one buffer, from one pass over it."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=self.total[1:])
        self.inverse = powers(_INVERSE, len(data) + 1)

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[begin]) * self.inverse[begin])


def words(texts: pa.Array) -> tuple[Runs, np.ndarray]:
    """The lower-cased words (runs of letters and digits) of each text, and their hashes."""
    data, starts = text_bytes(pc.utf8_lower(texts))
    found = runs(ALPHANUMERIC[data], starts)
    return found, Hasher(data)(found.begin, found.end)


def shingles(found: Runs, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of ``width`` words of each text, sorted, and the count of each text.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    counts = found.counts
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(found.first[1:], counts) - np.arange(len(hashes))  # words from here to the text's end
    value = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        step = hashes[k:] * powers(_BASE, k + 2)[-1]
        value[:len(hashes) - k] += np.where(left[:len(hashes) - k] > k, step, np.uint64(0))
    whole = (left >= width) | (np.arange(len(hashes)) == found.first[:-1][owner])
    owner, value = owner[whole], mix(value[whole])
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(counts))


def per_text(reduce: np.ufunc, values: np.ndarray, counts: np.ndarray, empty=0) -> np.ndarray:
    """Reduce consecutive groups of ``values``, one group for each text; ``empty`` where a text has none."""
    out = np.full((len(counts), *values.shape[1:]), empty, values.dtype)
    has = counts > 0
    if has.any():
        out[has] = reduce.reduceat(values, (np.cumsum(counts) - counts)[has], axis=0)
    return out
