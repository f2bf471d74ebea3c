"""Byte-level BPE encoding and decoding by recursive SQL inside each task.

A piece of text starts as one row for each byte. Each round joins neighbouring tokens with the table of merges
and contracts the pair of least rank, the leftmost first, until no pair of any piece can merge. Decoding joins
the ids with the vocabulary and puts the bytes together in order.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.pieces import ChunkStore, joined, splitter
from tillwright.llm.texts import per_text, small_batches

LONG_PIECE = 64            # bytes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The rounds for short pieces: the leftmost pair of least rank of each piece contracts.
ENCODE_SQL = """
WITH RECURSIVE state(piece, pos, token, merging) AS (
    SELECT piece, pos, token, true FROM input WHERE NOT long
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT piece, pos, token, lead(token) OVER places AS next, lead(pos) OVER places AS next_pos
        FROM state WHERE merging
        WINDOW places AS (PARTITION BY piece ORDER BY pos)
    ), least AS MATERIALIZED (
        SELECT piece, min(merged::BIGINT << 32 | pos) AS best, arg_min(next_pos, merged::BIGINT << 32 | pos) AS gone
        FROM pairs JOIN merges ON token = first AND next = second GROUP BY piece
    )
    SELECT piece, pos, CASE WHEN pos = best & 4294967295 THEN (best >> 32)::INTEGER ELSE token END, best IS NOT NULL
    FROM pairs LEFT JOIN least USING (piece) WHERE gone IS DISTINCT FROM pos)
)
SELECT piece, pos, token FROM state WHERE NOT merging
"""

# The same for long pieces in fewer rounds and with one state for all rounds. Every place of the least pair contracts
# at once where no token of lower rank contains the merged one, as nothing can then come between them; in a run of
# equal tokens that is every second place. Else the leftmost does.
ENCODE_LONG_SQL = """
WITH RECURSIVE state(piece, pos, token) USING KEY (piece, pos) AS (
    SELECT piece, pos, token FROM input WHERE long
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT piece, pos, token, lead(token) OVER places AS next, lead(pos) OVER places AS next_pos
        FROM state WHERE token IS NOT NULL
        WINDOW places AS (PARTITION BY piece ORDER BY pos)
    ), ranked AS MATERIALIZED (
        SELECT piece, pos, next_pos, merged, alone, token = next AS equal
        FROM pairs JOIN merges ON token = first AND next = second
    ), least AS MATERIALIZED (
        SELECT piece, min(merged) AS merged FROM ranked GROUP BY piece
    ), chosen AS MATERIALIZED (
        SELECT ranked.* FROM ranked JOIN least ON ranked.piece = least.piece AND ranked.merged = least.merged
    ), runs AS (
        SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY piece ORDER BY pos) AS run FROM (
            SELECT *, lag(next_pos) OVER (PARTITION BY piece ORDER BY pos) IS DISTINCT FROM pos AS fresh
            FROM chosen WHERE alone AND equal)
    ), merging AS MATERIALIZED (
        SELECT piece, pos, next_pos, merged FROM chosen WHERE alone AND NOT equal
        UNION ALL
        SELECT piece, pos, next_pos, merged FROM runs
        QUALIFY row_number() OVER (PARTITION BY piece, run ORDER BY pos) % 2 = 1
        UNION ALL
        SELECT piece, min(pos), min(next_pos), min(merged) FROM chosen WHERE NOT alone GROUP BY piece
    ), changes AS (
        SELECT piece, pos, merged AS token FROM merging UNION ALL SELECT piece, next_pos, NULL FROM merging
    )
    SELECT pairs.piece, pairs.pos, CASE WHEN changes.pos IS NULL THEN pairs.token ELSE changes.token END
    FROM pairs SEMI JOIN least ON pairs.piece = least.piece
    LEFT JOIN changes ON pairs.piece = changes.piece AND pairs.pos = changes.pos)
)
SELECT piece, pos, token FROM state WHERE token IS NOT NULL
"""

DECODE_SQL = """
SELECT string_agg(token, ' ' ORDER BY pos) || ' ' AS ids, unhex(string_agg(hex(bytes), '' ORDER BY pos)) AS bytes
FROM encoded JOIN vocabulary USING (token) GROUP BY piece ORDER BY piece
"""


@dataclass(frozen=True)
class Vocabulary:
    """Bytes of each token, in the order of their ranks."""

    tokens: tuple[bytes, ...]

    @functools.cached_property
    def digest(self) -> bytes:
        return hashlib.sha256(b"\n".join(map(base64.b64encode, self.tokens))).digest()


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: a line for each token with its base64 bytes and its rank, ranks from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return Vocabulary(tuple(ranks[k] for k in range(len(ranks))))


class Encoder:
    """One task's database with the vocabulary and its merges."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.rank = {token: k for k, token in enumerate(vocabulary.tokens)}
        self.byte_rank = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        merges, inner = [], set()
        for merged, token in enumerate(vocabulary.tokens):
            for cut in range(1, len(token)):
                first, second = self.rank.get(token[:cut]), self.rank.get(token[cut:])
                if first is not None and second is not None:
                    merges.append((first, second, merged))
            for begin in range(len(token)):
                for end in range(begin + 2, len(token) + 1):
                    if self.rank.get(token[begin:end], -1) > merged:
                        inner.add(self.rank[token[begin:end]])
        first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB"})
        alone = ~np.isin(merged, np.fromiter(inner, np.int32, len(inner)))
        self._table("merges", first=first, second=second, merged=merged, alone=alone)
        self._table("vocabulary", token=np.arange(len(self.rank), dtype=np.int32), bytes=list(vocabulary.tokens))
        self.split = splitter(pattern)
        self.chunks = ChunkStore(self.encode_chunks)

    def _table(self, name: str, **columns) -> None:
        rows = pa.table(columns)
        self.db.register("rows", rows)
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def encode(self, pieces: list[str]) -> list[tuple[str, bytes]]:
        """Ids of each piece, each followed by a space, and the bytes that they decode to."""
        data = [piece.encode() for piece in pieces]
        tokens = [[self.rank[x]] if x in self.rank else self.byte_rank[np.frombuffer(x, np.uint8)] for x in data]
        sizes = np.array([len(x) for x in tokens])
        self._table("input", piece=np.repeat(np.arange(len(data), dtype=np.int32), sizes), long=np.repeat(sizes > LONG_PIECE, sizes),
                    pos=np.arange(sizes.sum(), dtype=np.int32), token=np.concatenate(tokens).astype(np.int32))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE encoded AS {ENCODE_SQL}")
        if (sizes > LONG_PIECE).any():
            self.db.execute(f"INSERT INTO encoded {ENCODE_LONG_SQL}")
        found = self.db.sql(DECODE_SQL).to_arrow_table()
        return list(zip(found["ids"].to_pylist(), found["bytes"].to_pylist(), strict=True))

    def encode_chunks(self, chunks: list[str]) -> pa.Table:
        """The same for chunks of pieces, with the number of ids."""
        split = [self.split(chunk) for chunk in chunks]
        pieces = list(set().union(*split))
        encoded = dict(zip(pieces, self.encode(pieces), strict=True)) if pieces else {}
        known = [[encoded[piece] for piece in own] for own in split]
        ids = ["".join([x[0] for x in own]) for own in known]
        return pa.table({"ids": pa.array(ids, pa.large_string()), "n": pa.array([x.count(" ") for x in ids], pa.int64()),
                         "bytes": pa.array([b"".join([x[1] for x in own]) for own in known], pa.large_binary())})


_encoders: dict[tuple[bytes, str], Encoder] = {}


def encoder(vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> Encoder:
    """The encoder of this Python process, kept from task to task."""
    key = vocabulary.digest, pattern
    if key not in _encoders:
        _encoders[key] = Encoder(vocabulary, pattern)
    return _encoders[key]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text",
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode whole texts, decode the ids again, and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256``. NULL counts as an empty text, which has no tokens.
    """
    docs = small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encoder(vocabulary, pattern).chunks
        for batch in batches:
            for start, part, found, first in chunks.encode_all(batch["text"]):
                ids = [hashlib.sha256(own[:-1]).hexdigest() for own in joined(found["ids"], first)]
                decoded = [hashlib.sha256(own).hexdigest() for own in joined(found["bytes"], first)]
                counts = per_text(np.add, found["n"].to_numpy(), np.diff(first))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(part)), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                     pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                                   "ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to.

    ``tokenizers`` is the folder of the rank file, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet"),
                            read_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken")))


def with_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token counts of the documents, with digests of their ids and of what these decode to."""
    return encode_documents(docs, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
