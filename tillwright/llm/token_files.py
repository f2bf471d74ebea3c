"""Token id files compressed by a grammar, with random access.

Documents are encoded in the order of their ids and cut into shards. In each shard frequent pairs of neighbouring
ids are replaced by new symbols, again and again (Re-Pair), until no frequent pair is left. A shard stores its
symbols, the two symbols behind each new one, and how many ids every new symbol stands for, so that any range of
ids can be decoded without the rest.
"""

from __future__ import annotations

import binascii
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tillwright.llm.pieces import PLAIN, ChunkStore, joined
from tillwright.llm.texts import small_batches
from tillwright.session import new_work_dir

END_ID = 1
SHARD_IDS = 2_000_000      # a shard closes after the document that reaches this many ids
FIRST_SYMBOL = 1 << 16     # new symbols count from here; token ids must be smaller
MIN_PAIRS = 8              # times that a pair must occur to get a symbol
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)  # scatter pairs over the slots that count them

SEPARATOR = " ♥ "        # one id, and no plain chunk has it; the tokenizer drops the white space

FILE_SCHEMA = ("part int, shard int, before long, doc_ids array<{id}>, sizes array<long>, low binary, high binary, "
               "first binary, second binary, lengths binary")


@dataclass
class Shard:
    symbols: np.ndarray
    first: np.ndarray      # what each new symbol stands for
    second: np.ndarray
    lengths: np.ndarray    # ids that each new symbol expands to


def compress(ids: np.ndarray) -> Shard:
    """Replace frequent pairs by new symbols until no pair occurs ``MIN_PAIRS`` times without overlapping itself."""
    symbols = ids.astype(np.uint32)
    first, second, lengths = [], [], np.ones(FIRST_SYMBOL, np.int64)
    places = np.arange(len(symbols) - 1)  # of pairs that may still be frequent
    while len(places):
        left, right = symbols[places], symbols[places + 1]
        bits = len(places).bit_length()
        slot = ((left * _FACTORS[0] ^ right * _FACTORS[1]) * _FACTORS[2] >> np.uint32(32 - bits)).astype(np.int64)
        often = np.flatnonzero((np.bincount(slot, minlength=1 << bits) >= MIN_PAIRS)[slot])
        places, left, right, slot = places[often], left[often], right[often], slot[often]
        # each slot decides about one of its pairs; others wait for the next round
        pairs, names = left.astype(np.uint64) << np.uint64(32) | right, np.empty(1 << bits, np.uint64)
        names[slot] = pairs
        decided = names[slot] == pairs
        usable = decided.copy()
        usable[_overlapping(places, left == right)] = False
        counts = np.bincount(slot[usable], minlength=1 << bits)
        often = np.flatnonzero(counts >= MIN_PAIRS)
        often = often[np.argsort(np.frexp(counts[often])[1], kind="stable")]
        ranks = np.zeros(1 << bits, np.int32)
        ranks[often] = np.arange(1, len(often) + 1)
        rank = ranks[slot]
        rare = decided & (rank == 0)
        rank *= usable
        # Of pairs that share a symbol the more frequent one wins. Counts are compared roughly, or a long text whose
        # start is repeated more often than its end would take a round for each pair.
        near, ahead = np.diff(places) == 1, rank[1:] > rank[:-1]
        wins = rank > 0
        wins[:-1] &= ~(near & ahead)
        wins[1:] &= ~near | ahead | (rank[:-1] == 0)
        wins = np.flatnonzero(wins)
        taken = np.flatnonzero(np.bincount(rank[wins], minlength=len(often) + 1) >= MIN_PAIRS)
        symbol = np.zeros(len(often) + 1, np.uint32)
        symbol[taken] = np.arange(len(lengths), len(lengths) + len(taken))
        pairs = names[often[taken - 1]]
        first.append((pairs >> np.uint64(32)).astype(np.int64))
        second.append((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64))
        lengths = np.concatenate([lengths, lengths[first[-1]] + lengths[second[-1]]])
        wins = wins[symbol[rank[wins]] > 0]
        at = places[wins]
        symbols[at] = symbol[rank[wins]]
        # only pairs with a new symbol, and those not found to be rare, can be frequent in the next round
        again, kept = np.zeros(len(symbols), bool), np.ones(len(symbols), bool)
        again[places] = ~rare
        again[at], again[at[at > 0] - 1], kept[at + 1] = True, True, False
        symbols, again = symbols[kept], again[kept]
        places = np.flatnonzero(again[:-1])
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.uint32)
    return Shard(symbols, join(first), join(second), lengths[FIRST_SYMBOL:].astype(np.uint32))


def _overlapping(places: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Every second one of the pairs in a run of one symbol, as indices of ``places``."""
    twins = np.flatnonzero(same)
    order = np.arange(len(twins))
    opens = np.diff(places[twins], prepend=-2) != 1
    return twins[(order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 1]


def _levels(shard: Shard) -> Iterator[tuple[int, int]]:
    """Ranges of new symbols that stand only for token ids and symbols of earlier ranges."""
    newest = np.maximum(shard.first, shard.second).astype(np.int64) - FIRST_SYMBOL
    start = 0
    while start < len(newest):
        later = newest[start:] >= start
        stop = start + int(later.argmax()) if later.any() else len(newest)
        yield start + FIRST_SYMBOL, stop + FIRST_SYMBOL
        start = stop


def decode(shard: Shard, start: int, stop: int) -> np.ndarray:
    """The ids from place ``start`` up to ``stop``, expanding only the symbols that hold them."""
    lengths = np.concatenate([np.ones(FIRST_SYMBOL, np.int64), shard.lengths])
    ends = np.cumsum(lengths[shard.symbols])
    lo, hi = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skip = start - (ends[lo - 1] if lo else 0)
    # what each new symbol expands to, end to end after the token ids
    begin = np.cumsum(lengths) - lengths
    flat = np.empty(int(lengths.sum()), np.uint32)
    flat[:FIRST_SYMBOL] = np.arange(FIRST_SYMBOL)

    def expand(symbols: np.ndarray) -> np.ndarray:
        sizes = lengths[symbols]
        return flat[np.repeat(begin[symbols] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]

    halves = np.stack([shard.first, shard.second], 1)
    for a, b in _levels(shard):
        ids = expand(halves[a - FIRST_SYMBOL:b - FIRST_SYMBOL].reshape(-1))
        flat[begin[a]:begin[a] + len(ids)] = ids
    return expand(shard.symbols[lo:hi])[skip:skip + stop - start]


_stores: dict[int, ChunkStore] = {}


def chunk_encoder(model: str) -> ChunkStore:
    """What chunks encode to by the tokenizer whose JSON is ``model``; one store for each Python process."""
    if hash(model) not in _stores:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core; more threads only wait for it
        tokenizer, normalized = Tokenizer.from_str(model), Tokenizer.from_str(model)
        tokenizer.encode_special_tokens = normalized.encode_special_tokens = True  # their strings in a text are ordinary text
        # Texts are normalized before, as the tokenizer would otherwise follow the place of every character.
        normalize, normalized.normalizer = tokenizer.normalizer.normalize_str, normalizers.Sequence([])
        (mark,) = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids

        def encode_plain(chunks: list[str]) -> pa.Array:
            text = normalize(SEPARATOR.join([*chunks, ""]))
            ids = np.array(normalized.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == mark) - np.arange(len(chunks))
            return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(chunks), [
                None, pa.py_buffer(np.append(0, 4 * ends)), pa.py_buffer(ids[ids != mark])])

        def encode_chunks(chunks: list[str]) -> pa.Table:
            """Plain chunks are encoded end to end, which is much faster; others go to the tokenizer one by one."""
            plain = np.array([PLAIN.fullmatch(chunk) is not None for chunk in chunks], bool)
            others = tokenizer.encode_batch_fast([chunks[k] for k in np.flatnonzero(~plain)], add_special_tokens=False)
            ids = pa.concat_arrays([encode_plain([chunks[k] for k in np.flatnonzero(plain)]),
                                    pa.array([struct.pack(f"<{len(x)}I", *x.ids) for x in others], pa.large_binary())])
            return pa.table({"ids": ids.take(pa.array(np.argsort(np.argsort(~plain, kind="stable"))))})

        _stores[hash(model)] = ChunkStore(encode_chunks)
    return _stores[hash(model)]


def write_token_files(docs: DataFrame, model: str, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of whole texts, each followed by the end id, in ascending order of ``doc_id``.

    ``model`` is the tokenizer's JSON. NULL counts as an empty text, which has only the end id.
    """
    docs = small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    end = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before, held, names, data = TaskContext.get().partitionId(), 0, 0, 0, [], []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(data), "<u4")
            packed = compress(ids)
            row = {"part": part, "shard": shard, "before": before, "doc_ids": names, "sizes": [len(x) // 4 for x in data],
                   "low": packed.symbols.astype("<u2").tobytes(), "high": (packed.symbols >> 16).astype("u1").tobytes(),
                   "first": packed.first.tobytes(), "second": packed.second.tobytes(),
                   "lengths": packed.lengths.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        schema, chunks = None, chunk_encoder(model)
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()),
                                ("doc_ids", pa.list_(id_type)), ("sizes", pa.list_(pa.int64())),
                                *((name, pa.binary()) for name in ("low", "high", "first", "second", "lengths"))])
            for start, texts, found, first in chunks.encode_all(batch["text"]):
                for name, ids in zip(batch["doc_id"].slice(start, len(texts)).to_pylist(),
                                     joined(found["ids"], first), strict=True):
                    names.append(name)
                    data.append(bytes(ids) + end)
                    held += len(ids) // 4 + 1
                    if held >= SHARD_IDS:
                        yield close()
                        shard, before, held, names, data = shard + 1, before + held, 0, [], []
        if names:
            yield close()

    schema = FILE_SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())
    docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, schema) \
        .write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    files = spark.read.parquet(path)
    sizes = files.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")) \
        .groupBy("part").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("offset"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch[name][k] for name in batch.schema.names}
                numbers = {name: np.frombuffer(row[name].as_buffer(), kind) for name, kind in
                           (("low", "<u2"), ("high", "u1"), ("first", "<u4"), ("second", "<u4"), ("lengths", "<u4"))}
                symbols = numbers["low"] | (numbers["high"].astype(np.uint32) << np.uint32(16))
                shard = Shard(symbols, numbers["first"], numbers["second"], numbers["lengths"])
                sizes = row["sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                ids = decode(shard, 0, int(ends[-1])).astype("<u4")
                crc = [binascii.crc32(ids[end - size:end]) for end, size in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array([row["part"].as_py()] * len(crc), pa.int32()),
                     pa.array(row["before"].as_py() + ends - sizes), pa.array(sizes), pa.array(crc, pa.int64())],
                    ["doc_id", "part", "inside", "n_tokens", "ids_crc32"])

    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.mapInArrow(unpack, f"doc_id {id_type}, part int, inside long, n_tokens long, ids_crc32 long") \
        .join(F.broadcast(offsets), "part") \
        .select("doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the token files of ``docs`` to the shared work folder and read them back."""
    with open(tokenizer_path, encoding="utf-8") as source:
        model = source.read()
    path = new_work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, model, path)
    return read_token_files(docs.sparkSession, path)


def document_token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in the token files.

    ``tokenizers`` is the folder of the tokenizer's file, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return round_trip(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
