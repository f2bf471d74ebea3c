"""Token ids of many random texts, made up for the tests, against the tokenizers' own libraries."""

import base64
import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tillwright.llm import byte_bpe, pieces, token_files
from tillwright.llm.pieces import joined

PARTS = ["İ", "ſ", "'", "'s", "'ſ", "’", ".", ",", "!?", "(", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " ", "a", "I'LL", "don't",
         "İSTANBUL", "straße", "café", "é", "ŉ", "ǅ", "K", "東京", "🙂", "١٢", "12", "x1", "_", "-", "the", " and", "River", "\x00", "̇"]


def random_texts(n):
    draw = random.Random(11)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(n)]


def colliding_texts():
    """Two different texts that agree in every hash which is a polynomial modulo a power of two."""
    ones = [bin(k).count("1") % 2 for k in range(4096)]
    return ["".join("ab"[x] for x in ones), "".join("ba"[x] for x in ones)]


def tiktoken_ids(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return [library.encode_ordinary(text) for text in texts]


def bpe_ids(texts):
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    slices = byte_bpe.encoder(vocabulary).chunks.encode_all(pa.array(texts))
    return [list(map(int, bytes(ids).split())) for _, _, found, first in slices for ids in joined(found["ids"], first)]


def tokenizer_ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    return [x.ids for x in library.encode_batch_fast(texts, add_special_tokens=False)]


def file_ids(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        slices = token_files.chunk_encoder(source.read()).encode_all(pa.array(texts))
        return [np.frombuffer(ids, "<u4").tolist() for _, _, found, first in slices for ids in joined(found["ids"], first)]


@pytest.mark.parametrize(("own", "library"), [(bpe_ids, tiktoken_ids), (file_ids, tokenizer_ids)])
def test_ids_match_library(own, library):
    texts = random_texts(20_000) + colliding_texts()
    wrong = [text for text, ids, wanted in zip(texts, own(texts), library(texts), strict=True) if ids != wanted]
    assert not wrong, wrong[:5]


def test_plain_words_are_encoded_together(monkeypatch):
    """One call for each word would take several times as long as the words themselves."""
    sizes = []

    class Counted:
        def __init__(self, model):
            self.__dict__["inner"] = Tokenizer.from_str(model)

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def __setattr__(self, name, value):
            setattr(self.inner, name, value)

        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return self.inner.encode_batch_fast(texts, **options)

    monkeypatch.setattr(token_files, "_stores", {})
    monkeypatch.setattr(token_files, "Tokenizer", SimpleNamespace(from_str=Counted))
    texts = [" ".join(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}, don't" for k in range(600)), "東京 café"]
    assert file_ids(texts) == tokenizer_ids(texts)
    assert sum(sizes) < 10


def test_store_forgets_and_learns_again(monkeypatch):
    monkeypatch.setattr(pieces, "STORE_BYTES", 20_000)
    store = pieces.ChunkStore(lambda chunks: pa.table({"length": pa.array([len(x) for x in chunks], pa.int64())}))
    for start in range(0, 3000, 100):
        texts = ["often seen"] + [f"word{k} is{k}" for k in range(start, start + 100)]
        for _, part, found, first in store.encode_all(pa.array(texts)):
            assert np.add.reduceat(found["length"].to_numpy(), first[:-1]).tolist() == [len(x) for x in part.to_pylist()]
        assert store.size < 40_000
