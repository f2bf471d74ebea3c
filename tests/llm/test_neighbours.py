"""Fingerprint links, vector codes and spelling variants against brute force, on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillwright.llm import fingerprints, spelling, vector_codes
from tillwright.llm.skew import join_distinct

DOCS = "doc_id long, text string, print long, label long"
ODD_TEXTS = [None, "", " \n\t", "one", "One two", "naïve café 東京 🙂‍↔️ ÉTÉ", "a" * 5000, "a b c d e " * 30000]


def slow_fingerprint(text):
    words = [w for w in re.split("[ \t\n\x0b\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    """Smallest id of the group of each row, by following all links."""
    group = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if linked(a, b) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    known = {g: min((i for i, h in zip(ids, group, strict=True) if h == g and i is not None), default=None) for g in group}
    return [known[g] for g in group]


def test_fingerprint_groups_match_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 40, 400]))) for _ in range(60)]
    for text in texts[:40]:  # near copies, one word changed at a time
        own = text.split()
        for _ in range(4):
            own[draw.randrange(len(own))] = draw.choice(words)
            texts.append(" ".join(own))
    texts += ODD_TEXTS + texts[:5]
    rows = [(k if k % 50 else None, text, 1, 2) for k, text in enumerate(texts, 1)]
    got = fingerprints.fingerprint_groups(spark.createDataFrame(rows + rows[-1:], DOCS)).collect()
    prints = [slow_fingerprint(text) for _, text, _, _ in rows]
    wanted = smallest_reachable([row[0] for row in rows], lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    expected = Counter(zip([row[0] for row in rows], [f"{x:016x}" for x in prints], wanted, strict=True))
    expected[rows[-1][0], f"{prints[-1]:016x}", wanted[-1]] += 1
    assert Counter(map(tuple, got)) == expected
    assert len(set(wanted)) < len(set(prints)) < len(rows)


def test_crowded_meeting_places_keep_all_links(spark, monkeypatch):
    """Thousands of fingerprints that share most bits are compared in blocks, and lose no link."""
    monkeypatch.setattr(fingerprints, "BLOCK", 50)
    draw = np.random.default_rng(1)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (600, 5), np.uint64), axis=1)
    prints = np.unique(np.uint64(0x5DEECE66D1234567) ^ flips)
    links = fingerprints.fingerprint_links(spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "print long"))
    groups = {row["node"]: row["label"] for row in fingerprints.connected_groups(links).collect()}
    signed = prints.view(np.int64).tolist()
    wanted = smallest_reachable(signed, lambda a, b: int(prints[a] ^ prints[b]).bit_count() <= 4)
    assert [groups.get(x, x) for x in signed] == wanted


def test_fingerprints_of_no_documents(spark):
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], DOCS)).count() == 0


def plain_codes(vectors):
    """Codes, errors and codebooks by comparing every part with every entry."""
    numbers = np.floor(np.array(vectors) * 256).astype(np.int64).reshape(len(vectors), 16, -1)
    books = numbers[:64].swapaxes(0, 1).copy()
    nearest = lambda: ((numbers[:, :, None] - books) ** 2).sum(axis=3)
    for _ in range(2):
        found = nearest().argmin(axis=2)
        for part, entry in {(p, e) for row in found.tolist() for p, e in enumerate(row)}:
            own = numbers[found[:, part] == entry, part]
            books[part, entry] = own.sum(axis=0) // len(own)
    return nearest().argmin(axis=2), nearest().min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("n", [1, 40, 700])
def test_vector_codes_match_brute_force(spark, n):
    vectors = np.round(np.random.default_rng(n).normal(size=(n, 32)), 1)  # rounded, so that distances tie
    vectors[n // 2:] = vectors[:n - n // 2]
    rows = [(k, v, "x") for k, v in enumerate(vectors.tolist())]
    bad = [None, [], [1.0] * 5, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [None] + [0.0] * 31, [1e30] * 32]
    rows += [(-1 - k, v, None) for k, v in enumerate(bad)]
    random.Random(n).shuffle(rows)
    coded, books = vector_codes.fit_codes(spark.createDataFrame(rows, "id long, value array<double>, entries string"), "id", "value")
    got = {row["id"]: (row["entries"], row["error"]) for row in coded.select("row.id", "entries", "error").collect()}
    codes, errors, entries = plain_codes(vectors)
    assert (books.entries == entries).all()
    assert got == {k: (codes[k].tolist(), errors[k]) for k in range(n)}


def test_codes_of_no_vectors(spark):
    coded, _ = vector_codes.fit_codes(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.count() == 0


def test_embedding_codes_sum_errors_by_label(spark):
    codes = vector_codes.embedding_codes(spark, data_root("odd"))
    labels = spark.read.parquet(f"{data_root('odd')}/embeddings.parquet").select("vec_id", "label")
    totals = codes.join(labels, "vec_id").groupBy("label").agg(F.sum("error").alias("total"), F.max("label_error").alias("most"),
                                                              F.min("label_error").alias("least")).collect()
    assert len(totals) > 5 and all(row["total"] == row["most"] == row["least"] for row in totals)


def slow_variants(counts):
    letters = sorted({c for word in counts for c in word})
    out = set()
    forms, near = {}, {}
    for word, n in counts.items():
        cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1)}
        near[word] = sorted((edits & counts.keys()) - {word}, key=lambda x: (-counts[x], x))
        if near[word] and counts[near[word][0]] >= 5 * n:
            forms[word] = near[word][0]
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        out.add((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return out


def test_spelling_variants_match_brute_force(spark):
    """Few letters and many runs of one letter, so that most words have neighbours of all kinds."""
    draw = random.Random(3)
    words = {"".join(draw.choices("abÿ", [5, 2, 1], k=draw.randint(5, 9))) for _ in range(400)} | {"aaaaaa", "aaaaaaa", "z" * 3000}
    counts = {word: draw.choice([5, 6, 30, 160, 900]) for word in words}
    text = [f"{word.upper() if word.isascii() else word}, " * n for word, n in counts.items()]
    rows = [(k, t, 0, 0) for k, t in enumerate([*text, "rarely rarely", *ODD_TEXTS[:5]])]
    docs = spark.createDataFrame(rows, DOCS)
    got = {tuple(row) for row in spelling.spelling_variants(docs).collect()}
    assert got == slow_variants({word: n for word, n in counts.items() if len(word) > 5})
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_join_with_hot_and_missing_keys(spark):
    rows = spark.createDataFrame([(k, 1 if k % 3 else k % 50) for k in range(9000)] + [(-1, None)], "id long, key long")
    table = spark.createDataFrame([(k, str(k)) for k in range(0, 50, 2)] + [(1, "1")], "key long, name string")
    got = {row["id"]: row["name"] for row in join_distinct(rows, table, "key").collect()}
    keys = {row["id"]: row["key"] for row in rows.collect()}
    assert got == {i: str(k) if k is not None and (k == 1 or k % 2 == 0) else None for i, k in keys.items()}
