"""Nearest neighbours by cosine, with an adaptive dimension scan in an inverted file.

All vectors are assigned to lists around centres, and each query probes the lists nearest
to it. Within a list, vectors are rotated at random and scanned in blocks of columns: after
each block, a hypothesis test on the partial distance abandons candidates that are very
unlikely to be near enough (Gao and Long, "High-Dimensional Approximate Nearest Neighbor
Search: with Reliable and Efficient Distance Comparison Operations", SIGMOD 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from folio.session import materialize

SAMPLE_ROWS = 20_000     # vectors that the centres and the number of probes are fitted on
SAMPLE_QUERIES = 200
TARGET_RECALL = 0.97
MOST_LISTS = 4096
LIST_PART = 4096         # a list is searched in parts of about so many vectors
QUERY_BLOCK = 8192       # and for blocks of about so many queries
COLUMN_BLOCK = 16
SIGNIFICANCE = 2.1       # larger: fewer wrong abandonments, more work


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps the squares in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 2) -> np.ndarray:
    """Spherical k-means on unit vectors."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        found, starts = np.unique(nearest[order], return_index=True)
        total = np.add.reduceat(sample[order], starts, axis=0)
        norms = np.sqrt((total**2).sum(axis=1))
        centres = centres.copy()
        centres[found[norms > 0]] = total[norms > 0] / norms[norms > 0, None]
    return centres


def fit_probes(sample: np.ndarray, centres: np.ndarray, neighbours: int, recall: float) -> int:
    """Lists to probe so that sampled queries find ``recall`` of their true neighbours."""
    queries = sample[:SAMPLE_QUERIES]
    near = queries @ sample.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -2
    true = np.argsort(-near, axis=1)[:, :min(neighbours, len(sample) - 1)]
    home = np.argmax(sample @ centres.T, axis=1)
    order = np.argsort(-(queries @ centres.T), axis=1)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(len(centres))[None], axis=1)
    needed = np.sort(np.take_along_axis(rank, home[true], axis=1).ravel())
    return int(needed[min(len(needed) - 1, math.ceil(recall * len(needed)))]) + 1 if len(needed) else 1


def scan_list(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, neighbours: int,
              rotation: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the nearest of one list's vectors: (query, their rows, cosines).

    A candidate's squared distance, projected from the columns seen so far, must not exceed
    the best distances found by more than chance explains. Survivors get exact cosines.
    """
    dimensions = vectors.shape[1]
    turned, turned_queries = (vectors @ rotation).T.copy(), queries @ rotation
    for k, query in enumerate(turned_queries):
        alive = np.arange(len(ids))
        partial = np.zeros(len(alive))
        # The first candidates, seen in full, give the distance to beat.
        first = alive[:neighbours * 8]
        bound = 2 - 2 * np.sort(vectors[first] @ queries[k])[::-1][neighbours - 1:neighbours]
        for start in range(0, dimensions, COLUMN_BLOCK):
            end = min(start + COLUMN_BLOCK, dimensions)
            gap = turned[start:end, alive] - query[start:end, None]
            partial += np.einsum("ij,ij->j", gap, gap)
            if len(bound) and end < dimensions:
                limit = bound[0] * end / dimensions * (1 + SIGNIFICANCE / math.sqrt(end))**2 + 1e-12
                near = partial <= limit
                alive, partial = alive[near], partial[near]
        cosines = vectors[alive] @ queries[k]
        best = np.lexsort((ids[alive], -cosines))[:neighbours]
        yield k, alive[best], cosines[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 5,
                       recall: float = TARGET_RECALL) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's neighbours.

    ``vectors`` has ``vec_id`` and ``embedding``. Queries are the rows where ``is_query``
    holds, candidates all rows but the query's own; the largest cosines come first, ties by
    smaller ``vec_id``. Null, empty and zero vectors, and those with null or non-finite
    components, take no part, nor do vectors whose length differs from the commonest one's.
    Centres and the number of probes are fitted on ``SAMPLE_ROWS`` vectors; every vector is
    indexed. Of equal vectors, only the first ``neighbours + 1`` by id can be results, so only
    these are indexed as candidates, however many there are. Equal queries are searched once,
    for one neighbour more, as each leaves out itself.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
    sizes = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").take(1)
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimensions, rows = sizes[0]["n"], sizes[0]["count"]
    usable = usable.where(F.size("embedding") == dimensions)
    sample = _unit(_matrix(usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS)
                           .select("embedding").toArrow()["embedding"]))
    lists = max(1, min(MOST_LISTS, len(sample) // 8, int(math.sqrt(rows))))
    centres = fit_centres(sample, lists)
    probes = fit_probes(sample, centres, neighbours, recall)
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(dimensions, dimensions)))[0]
    shared = spark.sparkContext.broadcast((centres, rotation))

    def assign(number: int, kept: list[str]):
        """Rows with the ``number`` lists nearest to their ``embedding``, and the columns ``kept``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                near = _unit(_matrix(batch["embedding"])) @ shared.value[0].T
                chosen = np.argpartition(-near, number - 1, axis=1)[:, :number]
                rows = pa.array(np.repeat(np.arange(len(batch)), number))
                yield pa.record_batch([pa.array(chosen.ravel().astype(np.int32)),
                                       *(batch[name].take(rows) for name in kept)], ["list", *kept])
        return run

    def pieces(table: DataFrame, size: int) -> Column:
        """Into how many pieces of about ``size`` rows each list of a table is cut."""
        numbers = {row["list"]: math.ceil(row["count"] / size)
                   for row in table.groupBy("list").count().where(F.col("count") > size).collect()}
        if not numbers:
            return F.lit(1)
        return F.coalesce(F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col("list")], F.lit(1))

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = materialize(
        usable.select("vec_id", "embedding").withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= neighbours + 1).drop("copy")
        .mapInArrow(assign(1, ["vec_id", "embedding"]), "list int, vec_id long, embedding array<double>"))
    # Two hashes stand for a query's vector.
    asked = usable.where("is_query").select("vec_id", "embedding", F.xxhash64("embedding").alias("key"),
                                            F.xxhash64(F.lit(1), "embedding").alias("key2"))
    distinct = materialize(asked.select("key", "key2", "embedding").dropDuplicates(["key", "key2"]))
    # Long lists are cut into parts, and their queries into blocks; each block meets each part.
    parts = pieces(candidates, LIST_PART)
    blocks = pieces(distinct.mapInArrow(assign(probes, []), "list int"), QUERY_BLOCK)
    every = lambda number: F.explode(F.sequence(F.lit(0), number - 1))
    placed = (candidates.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
              .withColumn("block", every(blocks)))
    queries = (distinct.mapInArrow(assign(probes, ["key", "key2", "embedding"]),
                                   "list int, key long, key2 long, embedding array<double>")
               .withColumn("block", F.pmod("key2", blocks).cast("int")).withColumn("part", every(parts)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(left) and len(right):
            ids = right["vec_id"].to_numpy()
            for k, best, cosines in scan_list(_unit(_matrix(left["embedding"])), _unit(_matrix(right["embedding"])),
                                              ids, neighbours + 1, shared.value[1]):
                rows.append(np.full(len(best), k))
                found.append(ids[best])
                scores.append(cosines)
        rows = np.concatenate(rows)
        return pa.table({"key": left["key"].to_numpy()[rows], "key2": left["key2"].to_numpy()[rows],
                         "vec_id": np.concatenate(found), "score": np.concatenate(scores)})

    near = (queries.groupBy("list", "part", "block").cogroup(placed.groupBy("list", "part", "block"))
            .applyInArrow(search, "key long, key2 long, vec_id long, score double"))
    order = Window.partitionBy("key", "key2").orderBy(F.desc("score"), "vec_id")
    best = (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours + 1)
            .groupBy("key", "key2").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    return (asked.select(F.col("vec_id").alias("query_id"), "key", "key2").join(best, ["key", "key2"])
            .select("query_id", F.posexplode(others).alias("place", "found"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score"))
