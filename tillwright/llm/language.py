"""Language identification of texts that may mix languages.

Each language has a table of letter-trigram likelihoods. A text's words are taken as drawn from a mixture of
languages; expectation-maximisation estimates the share of each, and a penalised likelihood picks the smallest
set of languages that explains the text. A background of equally likely trigrams takes up words of none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.texts import LETTER, per_text, runs, slices, small_batches, text_bytes

TABLE_BITS = 17
TRAIN_DOCS = 4000          # labelled documents learned from, for each language
SMOOTHING = 0.05           # added to each trigram's count
OVERLAP = 3.0              # each letter lies in three trigrams, so their evidence counts a third
MAX_ROUNDS = 12
MIN_SHARE = 0.5            # of a text's words that learned languages must explain, for the text to be kept

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray      # log-likelihood of each trigram: a column for each language, the background last


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram of each letter with its neighbours; the letters of each word; the words of each text."""
    data, starts = text_bytes(pc.utf8_lower(texts))
    letters = LETTER[data]
    found = runs(letters, starts)
    padded = np.full(len(data) + 2, 32, np.uint32)
    padded[1:-1][letters] = data[letters]
    at = np.flatnonzero(letters)
    left, right = padded[at], padded[at + 2]
    lengths = found.end - found.begin
    last = np.cumsum(lengths) - 1
    left[last - lengths + 1] = 32
    right[last] = 32
    code = (left << np.uint32(16)) | (padded[at + 1] << np.uint32(8)) | right
    return (code * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS), lengths, found.counts


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  train_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Learn trigram likelihoods from about ``train_docs`` whole texts of each language.

    Rows without text or language are left out; which rows are taken depends only on a hash of their text.
    """
    rows = small_batches(labelled).select(F.col(text).alias("text"), F.col(lang).alias("lang")) \
        .where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 1), np.float32))
    share = F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, train_docs / sizes[name]))])
    taken = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], name))
                for _, part in slices(texts):
                    totals[name] = totals.get(name, 0) + np.bincount(_trigrams(part)[0], minlength=1 << TABLE_BITS)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "trigram": at, "n": total[at]})

    counts = taken.mapInArrow(count, "lang string, trigram long, n long") \
        .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toArrow()
    table = np.full((1 << TABLE_BITS, len(names)), SMOOTHING)
    column = pc.index_in(counts["lang"], pa.array(names)).to_numpy()
    np.add.at(table, (counts["trigram"].to_numpy(), column), counts["n"].to_numpy())
    table = np.log(table / table.sum(axis=0))
    background = np.full((len(table), 1), -TABLE_BITS * np.log(2))
    return LanguageModel(names, np.hstack([table, background]).astype(np.float32))


def _mixture(likelihood: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Shares of the languages of each text after expectation-maximisation over its words."""
    owner = np.repeat(np.arange(len(counts)), counts)
    for _ in range(MAX_ROUNDS):
        blame = likelihood * shares[owner]
        blame /= blame.sum(axis=1, keepdims=True)
        new = per_text(np.add, blame, counts) / np.maximum(counts, 1)[:, None]
        done = np.abs(new - shares).max(initial=0) < 0.005
        shares = new
        if done:
            break
    return shares


def language_shares(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Share of each language, and last of the background, in each text, and the place of its likeliest language.

    All are zeros for texts without letters.
    """
    grams, lengths, counts = _trigrams(texts)
    width = len(model.languages) + 1
    out, likeliest = np.zeros((len(counts), width)), np.zeros(len(counts), int)
    has = np.flatnonzero(counts)
    if not len(has):
        return out, likeliest
    counts = counts[has]
    evidence = per_text(np.add, model.table[grams], lengths) / np.float32(OVERLAP)
    likeliest[has] = per_text(np.add, evidence, counts)[:, :max(width - 1, 1)].argmax(axis=1)
    top = evidence.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(evidence - top, -30))
    shares = _mixture(likelihood, counts, np.full((len(has), width), 1 / width, np.float32))
    order = np.argsort(-shares, axis=1, kind="stable")
    owner = np.repeat(np.arange(len(has)), counts)
    best, size = np.full(len(has), -np.inf), np.ones(len(has), int)
    chosen = np.zeros_like(shares, dtype=bool)
    for k in range(1, width + 1):
        chosen[np.arange(len(has)), order[:, k - 1]] = True
        part = np.where(chosen, np.maximum(shares, 1e-6), 0)
        part /= part.sum(axis=1, keepdims=True)
        fit = per_text(np.add, np.log((likelihood * part[owner]).sum(axis=1) + 1e-30), counts)
        value = fit - (k - 1) * np.log(counts + 1)
        better = value > best
        best[better], size[better] = value[better], k
        if not better.any():
            break
    rank = np.argsort(order, axis=1, kind="stable")
    kept = np.where(rank < size[:, None], np.maximum(shares, 1e-6), 0)
    kept /= kept.sum(axis=1, keepdims=True)
    mixed = np.flatnonzero(size > 1)
    if len(mixed):
        words_of = np.isin(owner, mixed)
        kept[mixed] = _mixture(likelihood[words_of], counts[mixed], kept[mixed])
    out[has] = kept
    return out, likeliest


def detect_languages(model: LanguageModel, text: Column) -> Column:
    """Struct of the languages found in a text, largest share first, their shares, and the likeliest learned language.

    Both arrays are empty for NULL, for empty texts, for texts without letters, and where only the
    background explains the text.
    """
    names = np.array([*model.languages, ""], dtype=object)

    @F.arrow_udf("struct<languages: array<string>, shares: array<double>, likeliest: string>")
    def detect(texts: pa.Array) -> pa.Array:
        found = [language_shares(model, part) for _, part in slices(texts)]
        shares = np.vstack([np.zeros((0, len(names) - 1)), *(own[:, :-1] for own, _ in found)])
        likeliest = np.concatenate([np.zeros(0, int), *(own for _, own in found)])
        order = np.argsort(-shares, axis=1, kind="stable")
        ranked = np.take_along_axis(shares, order, axis=1)
        present = ranked > 0
        offsets = pa.array(np.concatenate([[0], np.cumsum(present.sum(axis=1))]), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(names[order[present]], pa.string())),
             pa.ListArray.from_arrays(offsets, pa.array(ranked[present], pa.float64())),
             pa.array(names[likeliest], pa.string())], ["languages", "shares", "likeliest"])

    return detect(text)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the share of its words) and ``lang_set`` in place of any such columns.

    A text without letters is ``und`` with score 0. A text in none of the learned languages gets the
    likeliest of them with score 0.
    """
    fallback = F.col("_found.likeliest") if model.languages else F.lit(UNDETERMINED)
    found = docs.withColumn("_found", detect_languages(model, F.col(text)))
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({
        "lang_pred": F.when(lettered, F.coalesce(F.get("_found.languages", F.lit(0)), fallback))
        .otherwise(UNDETERMINED),
        "score": F.when(lettered, F.coalesce(F.get("_found.shares", F.lit(0)), F.lit(0.0))).otherwise(0.0),
        "lang_set": F.col("_found.languages"),
    }).drop("_found")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents at least half of whose words belong to the languages learned from the ``documents`` table.

    NULL and empty texts, texts without letters and texts in other languages go.
    """
    model = fit_languages(spark.read.parquet(f"{tables}/documents.parquet"))
    shares = detect_languages(model, F.col("text"))["shares"]
    return docs.where(F.aggregate(shares, F.lit(0.0), lambda total, share: total + share) >= MIN_SHARE)
