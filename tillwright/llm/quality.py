"""Text quality learned from trusted good texts and unlabelled ones.

No bad examples are needed. The share of good texts among the unlabelled ones is estimated first: where good texts are
densest the unlabelled ones are all good, so the ratio of both densities there is that share. Then a logistic model
minimises the non-negative unbiased risk: errors on good texts, plus errors on unlabelled texts taken as bad less what
the good ones among them contribute, a difference that is kept from falling under zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.texts import ALPHANUMERIC, Hasher, per_text, runs, shingles, slices, small_batches, text_bytes
from tillwright.operators.dims import bounded_broadcast

TRAIN_DOCS = 20_000        # of trusted and of unlabelled texts each
BINS = 6                   # steps of each measure's weight
STEPS, RATE, DECAY = 800, 0.2, 2e-4
THRESHOLD = 0.3

# Kinds of characters whose shares are measured.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:'\"", "!?", "|",
          "#$%&*@^~+=", "<>{}[]()\\/_-"]
_KIND = np.full(256, len(_KINDS))
for _k, _chars in enumerate(_KINDS):
    _KIND[[ord(c) for c in _chars]] = _k


def measures(texts: pa.Array) -> np.ndarray:
    """A row of measures for each text: shares of kinds of characters, and how its words repeat."""
    data, starts = text_bytes(texts)
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    kinds = np.bincount(owner * (len(_KINDS) + 1) + _KIND[data], minlength=len(texts) * (len(_KINDS) + 1))
    shares = kinds.reshape(len(texts), -1) / np.maximum(sizes, 1)[:, None]
    found = runs(ALPHANUMERIC[data], starts)
    hashes = Hasher(data)(found.begin, found.end)
    counts = np.maximum(found.counts, 1)
    again = np.zeros(len(hashes))
    again[1:] = hashes[1:] == hashes[:-1]
    return np.column_stack([
        shares, np.log1p(found.counts), per_text(np.add, (found.end - found.begin).astype(float), found.counts) / counts,
        per_text(np.add, again, found.counts) / counts,
        *(shingles(found, hashes, width)[1] / counts for width in (1, 2))])


@dataclass
class QualityModel:
    edges: np.ndarray      # inner limits of each measure's bins
    weights: np.ndarray    # of each bin of each measure
    bias: float
    prior: float           # share of good texts among the unlabelled

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.weights[np.arange(values.shape[1]), bins(self.edges, values)].sum(axis=1) + self.bias


def bins(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(own, column, "right") for own, column in zip(edges, values.T, strict=True)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _descend(good: np.ndarray, mixed: np.ndarray, slope) -> tuple[np.ndarray, float]:
    """Weights from gradient steps; ``slope`` gives the loss's derivative at each good and each mixed text."""
    width = good.shape[1]
    place = lambda b: (b + np.arange(width) * BINS).reshape(-1)
    at_good, at_mixed = place(good), place(mixed)
    w, bias, seen = np.zeros(width * BINS), 0.0, np.full(width * BINS + 1, 1e-8)
    for _ in range(STEPS):
        d_good, d_mixed = slope(w[at_good].reshape(-1, width).sum(axis=1) + bias,
                                w[at_mixed].reshape(-1, width).sum(axis=1) + bias)
        grad = np.append(np.bincount(at_good, np.repeat(d_good, width), len(w))
                         + np.bincount(at_mixed, np.repeat(d_mixed, width), len(w)) + DECAY * w,
                         d_good.sum() + d_mixed.sum())
        seen += grad ** 2
        step = RATE * grad / np.sqrt(seen)
        w, bias = w - step[:-1], bias - step[-1]
    return w.reshape(width, BINS), bias


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Least ratio of mixed to good texts above any score that at least a third of the good ones reach."""
    limits = np.quantile(good, np.linspace(0, 0.67, 50))
    ratio = [(mixed >= limit).mean() / (good >= limit).mean() for limit in limits]
    return float(np.clip(min(ratio), 0.01, 0.99))


def fit_from_measures(good: np.ndarray, mixed: np.ndarray) -> QualityModel:
    both = np.vstack([good, mixed])
    if not len(both):  # nothing to learn from: every text scores one half
        return QualityModel(np.zeros((both.shape[1], BINS - 1)), np.zeros((both.shape[1], BINS)), 0.0, 0.5)
    edges = np.quantile(both, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    good, mixed = bins(edges, good), bins(edges, mixed)
    n, m = max(len(good), 1), max(len(mixed), 1)
    rank = lambda w, b, x: w[np.arange(x.shape[1]), x].sum(axis=1) + b
    apart = _descend(good, mixed, lambda g, u: (-_sigmoid(-g) / n, _sigmoid(u) / m))
    prior = estimate_prior(rank(*apart, good), rank(*apart, mixed)) if len(good) and len(mixed) else 0.5

    def slope(g: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bad = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
        if bad < 0:  # the model overfits: step back until the difference is positive again
            return prior * _sigmoid(g) / n, -_sigmoid(u) / m
        return prior * (-_sigmoid(-g) - _sigmoid(g)) / n, _sigmoid(u) / m

    weights, bias = _descend(good, mixed, slope)
    return QualityModel(edges, weights, bias, prior)


def fit_quality(good: DataFrame, mixed: DataFrame, text: str = "text", train_docs: int = TRAIN_DOCS) -> QualityModel:
    """Learn from about ``train_docs`` whole texts each of trusted good and of unlabelled documents."""
    def measured(docs: DataFrame) -> np.ndarray:
        rows = small_batches(docs).select(F.col(text).alias("text")).where("text IS NOT NULL")
        share = min(1.0, train_docs / max(1, rows.count()))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, part in slices(batch["text"]):
                    yield pa.RecordBatch.from_pydict({"values": list(measures(part))})

        found = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000) \
            .mapInArrow(measure, "values array<double>").toArrow()["values"].combine_chunks()
        return found.flatten().to_numpy().reshape(len(found), -1) if len(found) \
            else np.zeros((0, measures(pa.array([""])).shape[1]))

    return fit_from_measures(measured(good), measured(mixed))


def quality(model: QualityModel, text: Column) -> Column:
    """Chance that a text is good; NULL counts as an empty text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [_sigmoid(model.raw(measures(part))) for _, part in slices(texts)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return score(text)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from four fifths of them.

    Their texts are the unlabelled ones, whether they have a label or not; those labelled good are the trusted ones.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    learned = docs.where(~held_out)
    good = labels.where((F.col("quality") == 1) & ~held_out).select("doc_id")
    model = fit_quality(learned.join(bounded_broadcast(good), "doc_id", "left_semi"), learned)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
