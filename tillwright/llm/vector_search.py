"""Nearest vectors by learned partitions.

A sample's neighbour graph is cut into partitions of equal size with few edges between them. A small classifier learns
to tell a vector's partition and files every vector. It sends a query to its likeliest partitions, as many as
the sample says are needed to find most of its neighbours, and the vectors there are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.texts import staged

SAMPLE = 8000              # vectors that partitions and classifier are learned from
PARTITION_ROWS = 1000      # vectors for each partition, until there are MAX_PARTITIONS
MAX_PARTITIONS = 32
NEIGHBOURS = 10            # edges of each vector in the sample's graph
ROOM = 1.05                # size of the largest partition, in average ones
RECALL = 0.96              # share of the sample's neighbours that routing must reach
STEPS, RATE = 150, 0.05    # of the classifier's training
BLOCK_VECTORS = 20_000     # vectors, and queries, that a task compares at once
SALTS = (64, 8, 1)         # groups of equal vectors shrink to their first ids in this many parts


@dataclass
class Router:
    weights: np.ndarray    # a column for each partition, the last row is the bias
    probes: int            # partitions that a query visits

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """Log-chance of each partition, up to a constant."""
        return _unit(vectors) @ self.weights[:-1] + self.weights[-1]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_in_sample(vectors: np.ndarray, queries: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` vectors of largest inner product with each vector named by ``queries``, not itself."""
    found = []
    for part in np.array_split(queries, len(queries) // 50 + 1):
        products = vectors[part] @ vectors.T
        products[np.arange(len(part)), part] = -np.inf
        found.append(np.argpartition(-products, n - 1, axis=1)[:, :n])
    return np.vstack(found)


def balanced_partitions(vectors: np.ndarray, near: np.ndarray, n_parts: int) -> np.ndarray:
    """Partition of each vertex of a neighbour graph, all of about the same size.

    Median cuts across the widest direction give the first partitions; then vertices move to the partition of most
    of their neighbours, those that gain most first, as long as there is room.
    """
    part = np.zeros(len(vectors), np.int64)
    cuts = [(np.arange(len(vectors)), 0, n_parts)]
    while cuts:
        rows, first, count = cuts.pop()
        part[rows] = first
        if count > 1:
            centred = vectors[rows] - vectors[rows].mean(axis=0)
            widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = rows[np.argsort(centred @ widest, kind="stable")]
            left = count // 2
            cut = len(rows) * left // count
            cuts += [(order[:cut], first, left), (order[cut:], first + left, count - left)]
    room = int(np.ceil(ROOM * len(vectors) / n_parts))
    own, other = np.repeat(np.arange(len(near)), near.shape[1]), near.reshape(-1)
    for _ in range(10):
        votes = np.zeros((len(vectors), n_parts))
        np.add.at(votes, (own, part[other]), 1)
        np.add.at(votes, (other, part[own]), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(votes)), best] - votes[np.arange(len(votes)), part]
        sizes = np.bincount(part, minlength=n_parts)
        moved = 0
        for k in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if sizes[best[k]] < room:
                sizes[part[k]] -= 1
                sizes[best[k]] += 1
                part[k] = best[k]
                moved += 1
        if moved < len(vectors) // 200:
            break
    return part


def fit_router(vectors: np.ndarray, n_parts: int, k: int) -> Router:
    """Partition a sample, learn to tell the partitions, and find how many a query for ``k`` vectors must visit."""
    if n_parts < 2:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    near = nearest_in_sample(vectors, np.arange(len(vectors)), min(NEIGHBOURS, len(vectors) - 1))
    part = balanced_partitions(_unit(vectors), near, n_parts)
    target = np.zeros((len(vectors), n_parts))
    np.add.at(target, (np.arange(len(vectors)), part), 1)
    np.add.at(target, (np.repeat(np.arange(len(near)), near.shape[1]), part[near.reshape(-1)]), 1 / near.shape[1])
    target /= target.sum(axis=1, keepdims=True)
    inputs = np.hstack([_unit(vectors), np.ones((len(vectors), 1))])
    weights, mean, spread = (np.zeros((inputs.shape[1], n_parts)) for _ in range(3))
    for step in range(1, STEPS + 1):
        chance = np.exp(np.clip(inputs @ weights, -50, 50))
        chance /= chance.sum(axis=1, keepdims=True)
        slope = inputs.T @ (chance - target) / len(inputs)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    router = Router(weights, n_parts)
    tried = np.arange(0, len(vectors), len(vectors) // 1000 + 1)
    chance = router.chances(vectors)
    rank = np.argsort(np.argsort(-chance[tried], axis=1, kind="stable"), axis=1)
    wanted = chance.argmax(axis=1)[nearest_in_sample(vectors, tried, min(k, len(vectors) - 1))]
    reached = np.bincount(np.take_along_axis(rank, wanted, axis=1).reshape(-1), minlength=n_parts).cumsum()
    router.probes = int(np.searchsorted(reached, RECALL * reached[-1])) + 1
    return router


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def first_ids(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest ids of each key (``low``, ``high``), in steps that never gather a large group."""
    for salts in SALTS:
        groups = Window.partitionBy("low", "high", F.pmod(F.xxhash64("id"), F.lit(salts))).orderBy("id")
        rows = rows.withColumn("place", F.row_number().over(groups)).where(F.col("place") <= n).drop("place")
    return rows.groupBy("low", "high").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def _comparer(n: int):
    def compare(table: pa.Table) -> pa.Table:
        """The ``n`` nearest ids of each query among the vectors of one block."""
        asked = table["asked"].to_numpy()
        points, queries = table.filter(pa.array(~asked)), table.filter(pa.array(asked))
        if not len(points) or not len(queries):
            return pa.table({"low": pa.array([], pa.int64()), "high": pa.array([], pa.int64()),
                             "hits": pa.array([], pa.list_(pa.struct([("far", pa.float64()), ("vec_id", pa.int64())])))})
        vectors, ids = _matrix(points["vector"]), points["ids"].combine_chunks()
        sizes, ids = np.diff(ids.offsets.to_numpy()), ids.flatten().to_numpy()
        begin = np.cumsum(sizes) - sizes
        sought = _matrix(queries["vector"])
        far, found, counts = [], [], []
        for part in np.array_split(sought, len(sought) * len(vectors) // 4_000_000 + 1):
            distance = -(part @ vectors.T)
            least = np.partition(distance, n - 1, axis=1)[:, n - 1:n] if len(vectors) > n else np.inf
            row, column = np.nonzero(distance <= least)
            times = sizes[column]  # a vector stands for all ids that have it
            place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(begin[column], times)
            row, near, vec_id = np.repeat(row, times), np.repeat(distance[row, column], times), ids[place]
            order = np.lexsort((vec_id, near, row))
            row, near, vec_id = row[order], near[order], vec_id[order]
            held = np.bincount(row, minlength=len(part))
            kept = np.arange(len(row)) - np.repeat(np.cumsum(held) - held, held) < n
            far.append(near[kept])
            found.append(vec_id[kept])
            counts.append(np.minimum(held, n))
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]), pa.int32())
        hits = pa.StructArray.from_arrays([pa.array(np.concatenate(far)), pa.array(np.concatenate(found))], ["far", "vec_id"])
        return pa.table({"low": queries["low"], "high": queries["high"], "hits": pa.ListArray.from_arrays(offsets, hits)})

    return compare


def search(vectors: DataFrame, queried: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors nearest to each row that ``queried`` chooses, among all rows but itself.

    Nearness is the inner product, in double precision; ties go to the smaller id. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``. Rows whose id or vector is NULL, and vectors that are empty, zero, or hold NULL or
    non-finite components take no part, nor do those of another length than most. Rows that repeat an id count once.
    Equal vectors are compared once, whatever their number.
    """
    spark = vectors.sparkSession
    number = F.col("vector")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(queried, F.lit(False)).alias("asked")) \
        .where(F.col("id").isNotNull() & F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
               & F.exists(number, lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")) \
        .withColumns({"low": F.xxhash64("vector"), "high": F.xxhash64(F.lit(1), "vector"), "width": F.size("vector")})
    rows = staged(rows, "vectors")
    width = rows.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.col("width") == width["width"])
    keys = rows.groupBy("low", "high").agg(F.min("id").alias("id"), F.max("asked").alias("asked"))
    points = staged(rows.select("id", "vector").join(keys, "id")
                    .join(first_ids(rows.select("low", "high", "id"), k + 1), ["low", "high"]), "distinct-vectors")
    total = points.count()
    share = min(1.0, SAMPLE / total)
    sample = points.where(F.pmod("low", F.lit(1_000_000)) < share * 1_000_000).select("vector").toArrow()
    n_parts = max(1, min(MAX_PARTITIONS, total // PARTITION_ROWS, len(sample) // (2 * k)))
    router = fit_router(_matrix(sample["vector"]), n_parts, k)

    @F.arrow_udf("array<int>")
    def likeliest(batch: pa.Array) -> pa.Array:
        order = np.argsort(-router.chances(_matrix(batch)), axis=1, kind="stable")[:, :router.probes] if len(batch) \
            else np.zeros((0, router.probes))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * router.probes, pa.int32()),
                                        pa.array(order.reshape(-1), pa.int32()))

    filed = staged(points.withColumn("parts", likeliest("vector")), "filed-vectors")
    index = filed.withColumn("part", F.get("parts", F.lit(0)))
    visits = filed.where("asked").withColumn("part", F.explode("parts"))
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias(name))
    grid = F.broadcast(blocks(index, "across").join(blocks(visits, "down"), "part"))  # a row for each partition
    block = lambda n: F.pmod(F.xxhash64("low", "high"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["part", "a", "b", "asked", "low", "high", "ids", "vector"]
    pairs = index.withColumn("asked", F.lit(False)).join(grid, "part") \
        .withColumn("a", block("across")).withColumn("b", every("down")).select(columns) \
        .union(visits.join(grid, "part").withColumn("a", every("across")).withColumn("b", block("down")).select(columns))
    hits = pairs.groupBy("part", "a", "b").applyInArrow(
        _comparer(k + 1), "low long, high long, hits array<struct<far: double, vec_id: long>>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, k + 1)
    nearest = hits.groupBy("low", "high").agg(best.alias("hits"))
    others = F.slice(F.filter("hits", lambda hit: hit["vec_id"] != F.col("id")), 1, k)
    return rows.where("asked").join(nearest, ["low", "high"]).select(F.col("id").alias("query_id"), F.posexplode(others)) \
        .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return search(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)
