"""Severity of toxic language, by ordinal regression on the words of a text.

Grades are ordered (0 clean, 1 toxic, 2 severely toxic). One set of word weights gives a text's position on a
line, and ordered thresholds on that line separate the grades, so every grade learns from all labelled texts.
Features are words and word beginnings, present or not, so that one insult in a long text counts in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.texts import ALPHANUMERIC, Hasher, runs, slices, small_batches, staged, text_bytes

TRAIN_DOCS = 20_000        # labelled documents learned from
MAX_FEATURES = 20_000      # words and word beginnings that get a weight
MIN_TOXIC_DOCS = 4         # toxic documents that must hold a feature
MIN_ODDS = 8.0             # how many times likelier a feature must be in toxic documents
PREFIXES = (4, 5, 6)       # bytes of the word beginnings
STEPS, RATE, DECAY = 600, 0.3, 1e-4


@dataclass
class SeverityModel:
    features: np.ndarray   # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text and the text that each belongs to."""
    data, starts = text_bytes(pc.utf8_lower(texts))
    found = runs(ALPHANUMERIC[data], starts)
    hasher = Hasher(data)
    owner = np.repeat(np.arange(len(texts)), found.counts)
    values, owners = [hasher(found.begin, found.end)], [owner]
    for width in PREFIXES:
        longer = found.end - found.begin > width
        begin = found.begin[longer]
        values.append(hasher(begin, begin + width) + np.uint64(width))
        owners.append(owner[longer])
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], owner[new]


def _known(features: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``features`` of those that each text holds, and the text that each belongs to."""
    value, owner = _features(texts)
    at = np.minimum(np.searchsorted(features, value), max(len(features) - 1, 0))
    hit = features[at] == value if len(features) else np.zeros(len(value), bool)
    return at[hit], owner[hit]


def _toxic_features(labelled: DataFrame, max_features: int) -> np.ndarray:
    """Features much likelier in toxic than in clean documents, from counts over all labelled documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                value, owner = _features(part)
                toxic = batch["grade"].slice(start, len(part)).to_numpy() > 0
                value, back = np.unique(value, return_inverse=True)
                bad = np.bincount(back, toxic[owner], len(value)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "feature": value.view(np.int64), "toxic": bad,
                    "clean": np.bincount(back, minlength=len(value)) - bad})

    sizes = labelled.agg(F.sum((F.col("grade") > 0).cast("long")), F.count("*")).first()
    toxic, clean = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    odds = (F.col("toxic") / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    found = labelled.mapInArrow(count, "feature long, toxic long, clean long") \
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")) \
        .where((F.col("toxic") >= MIN_TOXIC_DOCS) & (odds >= MIN_ODDS)) \
        .orderBy(F.desc("toxic"), "feature").limit(max_features).select("feature").toArrow()
    return np.sort(found["feature"].to_numpy().view(np.uint64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int) \
        -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of P(grade > k) = sigmoid(x w - threshold k), for 0/1 features.

    ``rows`` and ``columns`` say which example holds which feature. The loss is the sum over thresholds of
    the logistic loss, minimised by gradient steps scaled to each parameter.
    """
    levels = max(int(grades.max(initial=0)), 1)
    above = grades[:, None] > np.arange(levels)
    # each threshold starts at its own base rate, and rarer grades count as much as common ones
    share = np.clip(above.mean(axis=0), 1e-3, 0.5)
    weight = np.where(above, 0.5 / share, 1.0)
    theta, w = np.arange(levels) + 2.0, np.zeros(n_features)
    seen_w, seen_t = np.full(n_features, 1e-8), np.full(levels, 1e-8)
    for _ in range(STEPS):
        line = np.bincount(rows, w[columns], len(grades))
        slope = weight * (_sigmoid(line[:, None] - theta) - above) / len(grades)
        grad_w = np.bincount(columns, slope.sum(axis=1)[rows], n_features) + DECAY * w
        grad_t = -slope.sum(axis=0)
        seen_w += grad_w ** 2
        seen_t += grad_t ** 2
        w -= RATE * grad_w / np.sqrt(seen_w)
        theta = np.maximum.accumulate(theta - RATE * grad_t / np.sqrt(seen_t))
    return w, theta


def fit_severity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", train_docs: int = TRAIN_DOCS,
                 max_features: int = MAX_FEATURES) -> SeverityModel:
    """Learn from about ``train_docs`` whole labelled texts.

    ``toxic`` is a grade from 0. Where labels only say toxic or not, toxic texts with at least the median
    number of different toxic features count as severe. Rows without text or label are left out.
    """
    rows = small_batches(labelled).select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("grade")) \
        .where("text IS NOT NULL AND grade IS NOT NULL")
    share = min(1.0, train_docs / max(1, rows.count()))
    rows = staged(rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000), "severity-sample")
    features = _toxic_features(rows, max_features)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                at, owner = _known(features, part)
                offsets = pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["grade"].slice(start, len(part)), pa.ListArray.from_arrays(offsets, pa.array(at, pa.int32()))],
                    ["grade", "held"])

    sample = rows.mapInArrow(known, "grade int, held array<int>").toArrow()
    grades = sample["grade"].to_numpy().copy()
    held = sample["held"].combine_chunks()
    sizes = pc.list_value_length(held).to_numpy(zero_copy_only=False)
    if grades.max(initial=0) == 1:
        grades[(grades == 1) & (sizes >= np.median(sizes[grades == 1]))] = 2
    owner = np.repeat(np.arange(len(grades)), sizes)
    weights, thresholds = fit_ordinal(owner, held.flatten().to_numpy(), grades, len(features))
    return SeverityModel(features, weights, thresholds)


def grade_chances(model: SeverityModel, texts: pa.Array) -> np.ndarray:
    """P(grade > k) of each text, a column for each threshold."""
    at, owner = _known(model.features, texts)
    line = np.bincount(owner, model.weights[at], len(texts))
    return _sigmoid(line[:, None] - model.thresholds)


def severity(model: SeverityModel, text: Column) -> Column:
    """Struct of the expected grade of a text and the chance that it is toxic at all; NULL counts as empty."""
    @F.arrow_udf("struct<expected: double, toxic: double>")
    def grade(texts: pa.Array) -> pa.Array:
        found = [grade_chances(model, part) for _, part in slices(texts)]
        above = np.vstack(found) if found else np.zeros((0, 1))
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0])], ["expected", "toxic"])

    return grade(text)


def labelled_documents(spark: SparkSession, tables: str) -> DataFrame:
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    return spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity (0 to 2) of every document, and whether it is toxic."""
    model = fit_severity(labelled_documents(spark, tables))
    found = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", severity(model, F.col("text")).alias("s"))
    return found.select("doc_id", F.col("s.expected").alias("severity"), (F.col("s.toxic") >= 0.5).alias("toxic"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that aren't toxic by a model learned from the ``documents`` and ``labels`` tables."""
    model = fit_severity(labelled_documents(spark, tables))
    return docs.where(severity(model, F.col("text"))["toxic"] < 0.5)
