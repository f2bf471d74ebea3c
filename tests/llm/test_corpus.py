"""Corpus operators against brute force, exact round trips and held-out labels, and on odd rows."""

import base64
import binascii
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from tests.conftest import data_root
from tillwright.llm import (byte_bpe, decontamination, language, near_duplicates, page_text, quality, site_trust,
                            token_files, toxicity, vector_search)

WORDS = "river stone carries morning light over quiet hills while small boats drift under old bridges near town".split()

# Texts made up for the tests: none, empty, no words, other scripts, blank lines, repeats and a long one.
ODD_TEXTS = [None, "", " \n\t", "!!! ...", "one", "naïve café — 東京 ١٢٣ 🙂‍↔️ end", "a" * 5000, "it's I'LL 12.5%  \r\n x",
             "One.\n\nTwo", "One\n\n\ntwo \n\n\n\n(three)\n\n", "One\t\n \n\ttwo",
             " ".join(WORDS), " ".join(WORDS), " ".join(WORDS * 3000)]


def odd_documents(spark):
    rows = [(k if k != 3 else None, text, "en", "web", 5) for k, text in enumerate(ODD_TEXTS)]
    rows.append(rows[-1])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def vocabulary():
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def operators(spark):
    docs = spark.read.parquet(f"{data_root('sf0.001')}/documents.parquet")
    benchmark = spark.createDataFrame([(1, " ".join(WORDS)), (2, None), (3, "")], "item_id long, text string")
    languages = language.fit_languages(docs)
    return {
        "languages": lambda df: language.predict_language(df, languages),
        "severity": lambda df: df.withColumn("severity", toxicity.severity(
            toxicity.fit_severity(toxicity.labelled_documents(spark, data_root("sf0.001"))), F.col("text"))),
        "quality": lambda df: df.withColumn("quality", quality.quality(quality.fit_quality(df, df), F.col("text"))),
        "near duplicates": near_duplicates.near_duplicate_groups,
        "leaks": lambda df: decontamination.leaked_passages(df, benchmark),
        "byte bpe": lambda df: byte_bpe.encode_documents(df, vocabulary()),
        "token files": lambda df: token_files.round_trip(df.where("doc_id IS NOT NULL"), tokenizer_path()),
    }


@pytest.mark.parametrize("name", ["languages", "severity", "quality", "near duplicates", "leaks", "byte bpe", "token files"])
def test_odd_and_no_rows(spark, name):
    """Columns that clash with internal names, odd texts, repeated rows and empty tables are all taken."""
    apply = operators(spark)[name]
    odd = odd_documents(spark)
    clashing = odd.withColumns({x: F.lit(1) for x in ("id", "size", "set_id", "held_out", "score", "_found", "n_tokens")})
    found = apply(clashing).collect()
    assert len(found) == {"leaks": len([r for r in odd.collect() if r.text and r.text.startswith("river")]) - 2 + 2 * 3000,
                          "token files": odd.count() - 1}.get(name, odd.count())
    assert apply(odd.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES], ids=[name for name, _ in STAGES])
def test_stages_take_odd_rows(spark, stage):
    odd = odd_documents(spark)
    kept = stage(spark, odd, data_root("sf0.001"))
    assert kept.count() <= odd.count()
    if stage is not STAGES[-1][1]:
        assert kept.columns == odd.columns
    assert stage(spark, odd.limit(0), data_root("sf0.001")).count() == 0


def test_bpe_matches_library(spark):
    tokens = vocabulary().tokens
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    docs = odd_documents(spark).where("doc_id IS NOT NULL")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in byte_bpe.encode_documents(docs, vocabulary()).collect():
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_token_files_match_library(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    docs = odd_documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in token_files.round_trip(docs, tokenizer_path()).collect()}
    start = 0
    for row in docs.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert tuple(found[row.doc_id]) == (row.doc_id, start, len(ids), binascii.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_decodes_any_range():
    random = np.random.default_rng(1)
    phrases = random.integers(0, 5000, (50, 10))
    ids = phrases[random.integers(0, 50, 2000)].reshape(-1)
    shard = token_files.compress(ids)
    assert len(shard.symbols) < len(ids) / 2
    for start, stop in ((0, 20_000), (0, 1), (777, 12_345), (19_999, 20_000)):
        assert (token_files.decode(shard, start, stop) == ids[start:stop]).all()


def test_grammar_leaves_no_frequent_pair():
    """Pairs that save little are replaced too, and so are pairs of one id."""
    random = np.random.default_rng(4)
    rare = np.tile(random.integers(0, 40_000, (500, 2)), (10, 1))
    noise = random.integers(0, 40_000, (5000, 30))
    for ids in (np.hstack([rare, noise]).reshape(-1), np.full(100_000, 7)):
        shard = token_files.compress(ids)
        pairs, counts = np.unique(np.stack([shard.symbols[:-1], shard.symbols[1:]]), axis=1, return_counts=True)
        assert not (counts[pairs[0] != pairs[1]] >= token_files.MIN_PAIRS).any()
        assert len(shard.symbols) < len(ids) - 4000
        assert (token_files.decode(shard, 0, len(ids)) == ids).all()
    assert len(shard.symbols) < 2 * token_files.MIN_PAIRS + 1


def test_near_duplicates_match_brute_force(spark):
    random = np.random.default_rng(2)
    texts = []
    for _ in range(60):  # families of texts that differ by a few words
        base = [f"w{k}" for k in random.integers(0, 500, 120)]
        for _ in range(4):
            copy = list(base)
            for at in random.integers(0, 120, random.integers(0, 4)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(group))


def test_leaks_with_few_edits(spark):
    item = " ".join(WORDS)
    texts = [f"Before it. {item.upper()}! After", f"x {item.replace('quiet', 'quite')} y", " ".join(WORDS[:12]), "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.leaked_passages(docs, benchmark).collect()}
    assert sorted(found) == [0, 1]
    assert texts[0][found[0].start:found[0].end].lower() == item and found[0].edits == 0 < found[1].edits


def test_held_out_labels(spark):
    root = data_root("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    good = quality.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    assert good.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    spoken = language.document_languages(spark, root).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
    assert spoken.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_mixed_languages_are_all_found(spark):
    docs = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet")
    model = language.fit_languages(docs)
    one, other = (docs.where((F.col("lang") == lang) & (F.length("text") > 1000)).orderBy("doc_id").first().text[:900] for lang in ("en", "de"))
    mixed = spark.createDataFrame([(f"{one} {other}",)], "text string")
    assert set(language.predict_language(mixed, model).first().lang_set) == {"en", "de"}


def test_words_of_no_language_get_the_likeliest(spark):
    model = language.fit_languages(spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet"))
    codes = spark.createDataFrame([("xwjñxj kkqñxw kjxñqj vxqxv",)], "text string")  # made up for the test
    found = language.predict_language(codes, model).first()
    assert (found.lang_pred, found.score, found.lang_set) == ("es", 0.0, [])


def test_page_text_with_and_without_article(spark):
    article = "<nav>Menu</nav><article><h1>Title</h1><p>Fish &amp; <b>chips</b>\n now</p></article><footer>end</footer>"
    frame = "<p>Welcome to the site</p><p>{}</p><p>All rights reserved</p>"
    pages = [(1, "http://a.example/x", article), (2, "http://b.example/1", frame.format("First story")),
             (3, "http://b.example/2", frame.format("Second story")), (4, None, None), (5, "nonsense", "")]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "Title Fish & chips now", 2: "First story", 3: "Second story", 4: "", 5: ""}


@pytest.mark.parametrize("page", [
    '<article><p class="notice">Cookies<p>Story</p><p>goes on</p></article>',
    '<article><p class="notice">Cookies<div>Story</div><p>goes on</p></article>',
    '<ul><li class="share">Share<li>Story</ul><p>goes on</p>',
    '<ul><li class="share">Share <ul><li>by mail<li>by post</ul></ul><p>Story</p><p>goes on</p>',
    '<div><div class="ad">Buy <p>this</div></div><p>Story</p><p>goes on</p>',
    '<section><div class="ad">Buy</section><article>Story <p>goes on</article>',
    '<p><span class="ad">Buy <b>this</b></p><p>Story</p><p>goes on</p>',
    '<table><tr><td class="menu">Home<td>Story<tr><td>goes on</table>',
    '<html><head><title>Title</title><meta charset="utf-8"><body><p>Story<p>goes on',
    '<nav><div><nav>Home</nav></div>Shop</nav>Story<br>goes on',
])
def test_frame_ends_without_its_end_tag(page):
    assert " ".join(text for _, text in page_text.text_lines(page)) == "Story goes on"


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><article>Story</article></div>',
    '<div class="no-sidebar"><p>Story</p></div><div class="left sidebar">Links</div>',
    '<div id="menu-page">Links<main>Story</main></div>',
])
def test_layout_names_keep_the_article(page):
    assert page_text.text_lines(page)[0][1] == "Story" and len(page_text.text_lines(page)) == 1


def common_length(own, other):
    """Length of the longest common subsequence by the plain recurrence."""
    row = [0] * (len(other) + 1)
    for a in own:
        new = [0]
        for n, b in enumerate(other):
            new.append(row[n] + 1 if a == b else max(row[n + 1], new[n]))
        row = new
    return row[-1]


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(5)
    for size in [0, 1, 3, 8, 20, 40] * 10 + [300, 700]:
        own, other = ([draw.randrange(2 + size // 3) for _ in range(draw.randint(0, size))] for _ in range(2))
        places = sorted(page_text.shared_lines(own, other))
        rest = iter(other)
        assert all(own[k] in rest for k in places) and len(places) == common_length(own, other)


def test_differences_decide_on_any_number_of_ranges(spark):
    """Unmarked lines stay only if the nearest page lacks them; shared lines of an article stay."""
    page = "<p>Welcome to {0}</p><article><p>Shared opening</p><p>Story {1}</p></article><p>Told by {1}</p><p>All rights reserved</p>"
    pages = [(k, f"http://{'a' if k % 3 else 'b'}.example/{k:02}", page.format("us", k)) for k in range(40)]
    pages += [pages[7], (50, None, page.format("us", 50)), (None, "http://c.example/", "<p>Alone</p>"), (51, "http://d.example", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumns({"host": F.lit("x"), "lines": F.lit(1)})
    expected = sorted((k, f"Shared opening Story {k} Told by {k}") for k in [*range(40), 7])
    default = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = {r.page_id: r.text for r in page_text.extract_text(frame).where("page_id >= 50 OR page_id IS NULL").collect()}
            assert found == {50: "Welcome to us Shared opening Story 50 Told by 50 All rights reserved", None: "Alone", 51: ""}
            kept = page_text.extract_text(frame).where("page_id < 50").collect()
            assert sorted((r.page_id, r.text) for r in kept) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)
    assert page_text.extract_text(frame.limit(0)).count() == 0


def test_addresses_are_judged_by_longest_rule_then_links(spark):
    link = '<a class="x" href="http://{}/">see</a>'
    pages = [(1, "http://WWW.Example.com/en/1", ""), (2, "https://a.example.com/en/1?x", ""), (3, "http://shop.com/x", ""),
             (4, "http://bad.net/es/1", ""), (5, "http://friend.org/1", link.format("bad.net")), (6, None, None),
             (7, "http://calm.org", ""), (8, "http://shop.com", "")]
    judged = site_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert found[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[2] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[3][2:] == ("com/", "allow") and found[4][2:] == ("net/es/", "block")
    assert found[5][2:] == (None, "block")  # it links to a blocked host
    assert found[6] == ("", "", None, "allow") and found[7][2:] == (None, "allow") and found[8][1:3] == ("", None)
    assert site_trust.judge_pages(spark.createDataFrame(pages[:0], "page_id long, url string, html string")).count() == 0


def test_vector_search_is_exact_on_small_tables(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 8)).astype("f4")
    vectors[100:160] = vectors[5]  # many copies of one vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (None, [1.0] * 8), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.search(table, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    exact = vectors.astype("f8")
    expected = []
    for q in range(0, 300, 20):
        score = exact @ exact[q]
        expected += [(q, k) for k in sorted(set(range(300)) - {q}, key=lambda k: (-round(score[k], 9), k))[:20]]
    assert [(r.query_id, r.vec_id) for r in found] == expected
    assert vector_search.search(table.limit(0), F.lit(True), 5).count() == 0


def test_routing_finds_most_neighbours(spark):
    root = data_root("sf0.1")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").orderBy("vec_id").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest_embeddings(spark, root).collect()}
    hit = total = 0
    for q in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        best = ids[np.argsort(-score)[:20]]
        hit, total = hit + sum((ids[q], b) in found for b in best), total + 20
    assert hit >= 0.9 * total


def test_rank_file_reads_in_rank_order(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in ((1, b"b"), (0, b"a"))))
    assert byte_bpe.read_vocabulary(str(path)).tokens == (b"a", b"b")
