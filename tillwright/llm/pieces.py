"""Fast exact tokenizing of many texts, from chunks that are encoded once.

Some places always lie between two pieces, for every split pattern used here: where white space begins, before and
after a line break or tab that ends it, and between a letter and a punctuation mark other than an apostrophe. So texts
are cut there, each distinct chunk is encoded once, and texts are put together from the results.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex

from tillwright.llm.texts import slices, text_bytes

STORE_BYTES = 96 << 20     # of known chunks and what they encode to
LEARNT_BYTES = 512 << 10   # of new chunks encoded at once; a longer one comes alone
OVERHEAD = 160             # bytes that a chunk takes besides its text and values

# White space, letters, and the marks that never share a piece with letters, all of ASCII.
_SPACE = np.array([chr(b) in "\t\n\v\f\r " for b in range(256)])
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() and chr(b) != "'" for b in range(256)])

# Characters for which Python's own patterns mean the same as Unicode properties: no digits beyond 0-9,
# no marks and no unusual spaces. Left out are also the dotted capital I and the long s, whose case has marks or ASCII letters.
PLAIN = re.compile(r"[\t\n\r -~¡-©«-±´¶-¸»¿-įı-žƀ-ɏ‐-‧€]*")
_SAME = {r"[^\s\p{L}\p{N}]": r"(?:[^\s\w]|_)", r"\p{L}": r"[^\W\d_]", r"\p{N}": r"\d"}


def plain_splitter(pattern: str) -> Callable[[str], list[str] | None]:
    """All matches of a split pattern with Unicode properties, by Python's faster patterns; None where they may differ."""
    for properties, same in _SAME.items():
        pattern = pattern.replace(properties, same)
    find, plain = re.compile(pattern).findall, PLAIN.fullmatch
    return lambda text: find(text) if plain(text) else None


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """All matches of a split pattern in any text."""
    fast, full = plain_splitter(pattern), regex.compile(pattern)

    def split(text: str) -> list[str]:
        found = fast(text)
        return full.findall(text) if found is None else found

    return split


class ChunkStore:
    """What each chunk encodes to. When full it forgets chunks that came up once, so that its memory stays bounded."""

    def __init__(self, encode: Callable[[list[str]], pa.Table]):
        self.encode = encode
        self.places: dict[bytes, int] = {}
        self.values = encode([])
        self.uses = np.zeros(0, np.int64)  # slices of texts that had each chunk
        self.size = 0

    def _add(self, chunks: list[bytes], values: pa.Table) -> None:
        self.places.update(zip(chunks, range(len(self.places), len(self.places) + len(chunks)), strict=True))
        self.values = pa.concat_tables([self.values, values]).combine_chunks()
        self.uses = np.append(self.uses, np.zeros(len(chunks), np.int64))
        self.size += sum(map(len, chunks)) + OVERHEAD * len(chunks) + values.nbytes

    def _forget(self) -> None:
        """Keep the chunks that came up again, or none if they fill half of the store."""
        kept = np.flatnonzero(self.uses > 1)
        names, values = list(self.places), self.values.take(pa.array(kept))
        self.places, self.values, self.uses, self.size = {}, self.values.slice(0, 0), self.uses[:0], 0
        self._add([names[k] for k in kept.tolist()], values)
        if self.size > STORE_BYTES // 2:
            self.places, self.values, self.uses, self.size = {}, self.values.slice(0, 0), self.uses[:0], 0

    def _values(self, chunks: list[bytes]) -> pa.Table:
        """What each of these distinct chunks encodes to. Those that aren't known yet are encoded, some at a time."""
        places = np.fromiter(map(self.places.get, chunks, repeat(-1)), np.int64, len(chunks))
        unknown = np.flatnonzero(places < 0)
        places[unknown] = len(self.places) + np.arange(len(unknown))
        new = [chunks[k] for k in unknown.tolist()]
        while new:
            ends = np.cumsum([len(chunk) for chunk in new])
            n = int(np.searchsorted(ends, LEARNT_BYTES)) + 1
            self._add(new[:n], self.encode([chunk.decode() for chunk in new[:n]]))
            new = new[n:]
        self.uses[places] += 1
        return self.values.take(pa.array(places))

    def encode_all(self, texts: pa.Array) -> Iterator[tuple[int, pa.Array, pa.Table, np.ndarray]]:
        """Slices of an array of texts: where each starts, its texts, the encoded chunks of all of them in order, and
        the first chunk of each text (with the total as last entry)."""
        for start, part in slices(texts):
            if self.size > STORE_BYTES:
                self._forget()
            chunks, first = _cut(part)
            names = chunks.dictionary_encode()
            data, ends = text_bytes(names.dictionary)
            raw, ends = data.tobytes(), ends.tolist()
            values = self._values([raw[a:b] for a, b in zip(ends, ends[1:], strict=False)])
            yield start, part, values.take(names.indices).combine_chunks(), first


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts end to end, and the first chunk of each text (with the total as last entry)."""
    data, starts = text_bytes(texts)
    space, letter, mark = _SPACE[data], _LETTER[data], _MARK[data]
    solid = ~space
    for lead in np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))):  # perhaps other white space
        solid[lead:lead + 3] = False
    cut = np.zeros(len(data) + 1, bool)
    last = space[:-1] & (data[:-1] != 32) & solid[1:]  # of white space before a word, a piece of its own
    last[starts[(starts > 0) & (starts < len(data))] - 1] = False  # at a text's end it belongs to the rest
    cut[1:-1] = (solid[:-1] & space[1:]) | last | (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
    cut[:-2] |= last
    cut[starts] = True
    begin = np.flatnonzero(cut[:-1])
    ends = pa.py_buffer(np.append(begin, len(data)))
    chunks = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, ends, pa.py_buffer(data)])
    return chunks, np.searchsorted(begin, starts)


def joined(values: pa.ChunkedArray, first: np.ndarray) -> list[memoryview]:
    """The values of each text's chunks end to end, without copying them again."""
    data, offsets = text_bytes(values.combine_chunks())
    view, ends = memoryview(data), offsets[first].tolist()
    return [view[a:b] for a, b in zip(ends, ends[1:], strict=False)]
