"""Spelling variants: rare words grouped under the frequent word that they differ from by one letter.

All words form a trie, and all reversed words another. A node of the first stands for a beginning, one of the second for
an ending, and each gets a number. A pair of numbers then stands for a word with a gap: the beginning before the gap and
the ending after it. Words that share a pair with one letter in the gap differ in that letter, and a word that is such a
pair without any letter is the other with that letter left out. Joining these pairs finds all neighbours and no others.
As words that share a pair differ in one given letter, there are never more of them than letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright.functions.ids import stored_ranges
from tillwright.llm.texts import small_batches, staged

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5                  # a word's form occurs at least so many times as often
HELD_WORDS = 200_000       # counted in a task before they are handed on


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """How often each word (``word``, ``n``) of at least ``min_letters`` occurs; only A-Z are lower-cased."""
    find = re.compile(WORD).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                              ["word", "n"])

        seen = Counter()
        for batch in batches:
            for own in batch["text"]:
                lower = (own.as_py() or "").encode("utf-8", "replace").lower().decode()
                seen.update(word for word in find(lower) if len(word) >= min_letters)
                if len(seen) > HELD_WORDS:
                    yield held()
                    seen.clear()
        yield held()

    return small_batches(docs).select(F.col(text).alias("text")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _shared(one: str, other: str) -> int:
    """Letters that two words have in common from the start."""
    n = 0
    for a, b in zip(one, other, strict=False):
        if a != b:
            break
        n += 1
    return n


def number_nodes(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Add ``path``: the number of the trie node of each beginning of the text ``key``, the shortest (none, 0) first.

    All rows share one trie. Numbers rise with the texts in code-point order. Texts must differ from each other.

    Ranges of the order are numbered on their own. A range's first nodes are the beginnings of its first text; those
    that the text before it also has are already numbered there, so the range takes over their numbers.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored_ranges(rows.withColumn("_key", F.col(key)), ["_key"], n)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, nodes, count = None, "", [0], 0
        for batch in batches:
            paths = []
            for own, text in zip(batch["_part"].to_pylist(), batch["_key"].to_pylist(), strict=True):
                if own != part:
                    part, last, nodes, count = own, "", [0], 0
                kept = _shared(last, text)
                nodes = nodes[:kept + 1] + list(range(count + 1, count + 1 + len(text) - kept))
                last, count = text, count + len(text) - kept
                paths.append(nodes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "_path"])

    schema = T.StructType([*ordered.schema.fields, T.StructField("_path", T.ArrayType(T.LongType()))])
    local = staged(ordered.repartition(n, "_part").sortWithinPartitions("_part", "_key").mapInArrow(walk, schema),
                   "trie-ranges")
    ends = local.groupBy("_part").agg(F.min("_key").alias("first"), F.max(F.struct("_key", "_path")).alias("last"),
                                      F.max(F.element_at("_path", -1)).alias("nodes")).orderBy("_part").collect()
    before, total, known, moved = "", 0, np.zeros(1, np.int64), []
    for end in ends:
        taken = known[:_shared(before, end["first"]) + 1]
        moved.append((end["_part"], taken.tolist(), total - len(taken) + 1))
        nodes = np.array(end["last"]["_path"])
        known = np.where(nodes < len(taken), taken[np.minimum(nodes, len(taken) - 1)], nodes + moved[-1][2])
        before, total = end["last"]["_key"], total + end["nodes"] - len(taken) + 1
    numbers = F.broadcast(spark.createDataFrame(moved, "_part int, _taken array<long>, _shift long"))  # a row for each range
    node = lambda x: F.when(x < F.size("_taken"), F.get("_taken", x.cast("int"))).otherwise(x + F.col("_shift"))
    return local.join(numbers, "_part").withColumn(path, F.transform("_path", node)) \
        .drop("_part", "_key", "_path", "_taken", "_shift")


def _gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of nodes around each letter of each word, and around no letter (``whole``).

    ``ends_run`` is true where the next letter differs: leaving out any letter of a run gives the same word.
    """
    for batch in batches:
        words = batch["word"].to_pylist()
        if not words:
            continue
        letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)  # one place more than letters
        begin = batch["begins"].flatten().to_numpy()
        size = np.array([len(word) + 1 for word in words])
        first = np.repeat(np.cumsum(size) - size, size)
        own = np.repeat(np.arange(len(words)), size)
        end = batch["ends"].flatten().to_numpy()[2 * first + size[own] - 1 - np.arange(len(begin))]  # from here on
        letter = np.flatnonzero(letters)
        columns = [np.concatenate([begin[letter], begin]), np.concatenate([end[letter + 1], end]),
                   np.concatenate([own[letter], own])]
        whole = np.arange(len(columns[0])) >= len(letter)
        run = np.concatenate([letters[letter] != letters[letter + 1], np.zeros(len(begin), bool)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0]), pa.array(columns[1]), batch["id"].take(pa.array(columns[2])),
             batch["n"].take(pa.array(columns[2])), pa.array(whole), pa.array(run)],
            ["begin", "end", "id", "n", "whole", "ends_run"])


def near_words(words: DataFrame) -> DataFrame:
    """How many words are one letter away from each of ``words`` (``id``, ``word``, ``n``, ``begins``, ``ends``), and which
    of them is the most frequent (the smallest id of equally frequent ones).

    Returns ``id``, ``n_near`` and ``best`` (``rank``, which is minus its count, and ``id``), for words that have any.
    """
    word = F.struct((-F.col("n")).alias("rank"), "id")
    pairs = words.select("id", "word", "n", "begins", "ends") \
        .mapInArrow(_gaps, "begin long, end long, id long, n long, whole boolean, ends_run boolean")
    met = pairs.groupBy("begin", "end").agg(
        F.array_sort(F.collect_list(F.when(~F.col("whole"), F.struct(word.alias("word"), "ends_run")))).alias("gapped"),
        F.min(F.when(F.col("whole"), word)).alias("whole")) \
        .where((F.size("gapped") > 1) | ((F.size("gapped") == 1) & F.col("whole").isNotNull()))
    shorter = lambda x: F.when(x["ends_run"], F.col("whole"))
    other = lambda x: F.get("gapped", F.when(x["word"]["id"] == F.col("gapped")[0]["word"]["id"], 1).otherwise(0))["word"]
    gapped = F.transform("gapped", lambda x: F.struct(
        x["word"]["id"].alias("id"), (F.size("gapped") - 1 + shorter(x).isNotNull().cast("int")).alias("n_near"),
        F.least(other(x), shorter(x)).alias("best")))
    longer = F.filter("gapped", lambda x: x["ends_run"])
    whole = F.array(F.struct(F.col("whole.id").alias("id"), F.size(longer).alias("n_near"), F.get(longer, F.lit(0))["word"].alias("best")))
    return met.select(F.inline(F.concat(gapped, whole))).where("id IS NOT NULL AND n_near > 0") \
        .groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms (``id``, ``form_id``) to the last one, as ``root_id``. Each step doubles the way that is known."""
    known = staged(forms.select("id", F.col("form_id").alias("root_id")), "word-roots")
    while True:
        further = known.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        new = staged(known.join(further, "root_id", "left")
                     .select("id", F.coalesce("further", "root_id").alias("root_id"), F.col("further").isNotNull().alias("moved")),
                     "word-roots")
        known = new.select("id", "root_id")
        if new.where("moved").isEmpty():
            return known


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Each frequent enough word of ``docs`` with the form that it is a variant of.

    Words are near if they differ by one inserted, deleted or replaced letter. A word's ``form`` is its most frequent near
    word (the first in code-point order of equally frequent ones), if that occurs ``ratio`` times as often or more, else
    NULL. ``root`` is the last form of forms, the word itself if it has none. ``n``, ``form_n`` and ``n_near`` count the
    occurrences of both and the near words. NULL, empty and wordless texts have no words; repeated rows count again.
    """
    counted = staged(count_words(docs, text, min_letters).where(F.col("n") >= min_count), "word-counts")
    begun = number_nodes(counted, "word", "begins").withColumn("back", F.reverse("word"))
    words = staged(number_nodes(begun, "back", "ends").withColumn("id", F.element_at("begins", -1)).drop("back"), "word-nodes")
    near = staged(near_words(words), "near-words")
    names = words.select("id", "word", "n")
    forms = staged(names.join(near, "id").where(-F.col("best.rank") >= F.col("n") * ratio)
                   .select("id", F.col("best.id").alias("form_id"), (-F.col("best.rank")).alias("form_n")), "word-forms")
    name = lambda kind: names.select(F.col("id").alias(f"{kind}_id"), F.col("word").alias(kind))
    return names.join(near.select("id", "n_near"), "id", "left").join(forms, "id", "left") \
        .join(last_forms(forms), "id", "left") \
        .join(name("form"), "form_id", "left").join(name("root"), "root_id", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
