"""Hard negatives for contrastive training, found exactly with a tree of split points.

All vectors are placed in a multiway hyperplane tree: each goes to the nearest of a node's
split points, down to a leaf. Every split point stores how near and how far the vectors of each
sibling subtree are from it (Brin, "Near Neighbor Search in Large Metric Spaces", VLDB 1995).
A search for scores in a window looks for vectors at distances in a ring around the anchor.
Subtrees whose stored ranges cannot meet the ring are left out, and the leaves that remain are
compared in full, so nothing is missed.

For inner products to become distances, each vector gets one more component, which brings all to
one length.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.vectors import in_steps, is_finite, of_common_length, rows_of
from folio.session import materialize

SAMPLE_ROWS = 16_384     # vectors that split points are chosen from, and that bound the windows
MOST_CHILDREN = 16
LEAF_SAMPLE = 128        # nodes with more sampled vectors are split
LEAF_PART = 2048         # leaves are searched in parts of about so many vectors
ANCHOR_BLOCK = 1024      # and for blocks of about so many anchors
# Scores are whole numbers of at most 64 bits.
MOST_SQUARED_LENGTH = 2**56
LOWEST = -2**62
SLACK = 1e-5             # rounding of distances, as a share of the common length

KEYS = ["key", "key2"]   # two hashes stand for an anchor's vector and label
FOUND = "key long, key2 long, most long, vec_id long, score long"


@dataclass
class Node:
    """Split points, what lies below each, and the distances to the vectors there."""

    points: np.ndarray
    children: list[Node | int]                         # a number is that of a leaf
    number: int
    least: np.ndarray = field(default=None)            # least[i, j]: from point i to subtree j
    most: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.least is None:
            size = len(self.points)
            self.least, self.most = np.full((size, size), np.inf), np.full((size, size), -np.inf)

    def nodes(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            if isinstance(child, Node):
                yield from child.nodes()

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row; ranges grow to hold their distances."""
        gaps = distances(rows, self.points)
        nearest, leaves = np.argmin(gaps, axis=1), np.zeros(len(rows), np.int32)
        for k, child in enumerate(self.children):
            here = nearest == k
            if here.any():
                self.least[:, k] = np.minimum(self.least[:, k], gaps[here].min(axis=0))
                self.most[:, k] = np.maximum(self.most[:, k], gaps[here].max(axis=0))
                leaves[here] = child.place(rows[here]) if isinstance(child, Node) else child
        return leaves

    def reach(self, rows: np.ndarray, near: np.ndarray, far: np.ndarray,
              slack: float) -> Iterator[tuple[np.ndarray, int]]:
        """Each leaf that may hold vectors between ``near`` and ``far`` from rows, with these rows."""
        gaps = distances(rows, self.points)[:, :, None]
        closest = np.maximum(gaps - self.most, self.least - gaps).max(axis=1) - slack
        furthest = (gaps + self.most).min(axis=1) + slack
        meets = (closest <= far[:, None]) & (furthest >= near[:, None])
        for k, child in enumerate(self.children):
            here = np.flatnonzero(meets[:, k])
            if len(here) and isinstance(child, Node):
                for below, leaf in child.reach(rows[here], near[here], far[here], slack):
                    yield here[below], leaf
            elif len(here):
                yield here, child


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squared = (np.einsum("ij,ij->i", rows, rows)[:, None] + np.einsum("ij,ij->i", points, points)
               - 2 * rows @ points.T)
    return np.sqrt(np.maximum(squared, 0))


def fit_tree(sample: np.ndarray) -> tuple[Node, int]:
    """A tree over the sample, and its number of leaves.

    A node's split points lie far apart: each next one is the vector furthest from those chosen.
    """
    nodes, leaves = [], [0]

    def split(rows: np.ndarray) -> Node | int:
        size = min(MOST_CHILDREN, len(rows) // LEAF_SAMPLE + 1)
        chosen, gaps = [0], distances(rows, rows[:1])
        while len(chosen) < size and gaps.min(axis=1).max() > 0:
            chosen.append(int(gaps.min(axis=1).argmax()))
            gaps = np.column_stack((gaps, distances(rows, rows[chosen[-1:]])))
        if len(chosen) == 1 and nodes:
            leaves[0] += 1
            return leaves[0] - 1
        node = Node(rows[chosen], [], len(nodes))
        nodes.append(node)
        nearest = np.argmin(gaps, axis=1)
        for k in range(len(chosen)):
            below = rows[nearest == k]
            if len(below) < len(rows):
                node.children.append(split(below))
            else:
                node.children.append(leaves[0])
                leaves[0] += 1
        return node

    return split(sample), leaves[0]


def level(rows: np.ndarray, squared_length: int) -> np.ndarray:
    """Rows with one more component, which brings them to the given length."""
    rows = rows.astype(np.float64)
    return np.column_stack((rows, np.sqrt(np.maximum(squared_length - np.einsum("ij,ij->i", rows, rows), 0))))


def best_allowed(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` highest allowed scores in each row, ties by column."""
    masked = np.where(allowed, scores, LOWEST)
    if masked.shape[1] > count:
        bound = np.partition(masked, -count, axis=1)[:, -count]
        row, column = np.nonzero(allowed & (masked >= bound[:, None]))
    else:
        row, column = np.nonzero(allowed)
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


class Search:
    """The placed vectors, ready to be searched by windows of scores."""

    def __init__(self, vectors: DataFrame, size: int, copies: int):
        """``vectors`` has ``vec_id``, ``label``, ``x``, ``squared`` (x's squared length) and ``KEYS``.

        Of vectors that agree in ``KEYS``, only the first ``copies`` by id can be results, so only
        these are placed, however many there are.
        """
        self.size = size
        spark = vectors.sparkSession
        self.longest = int(vectors.agg(F.max("squared")).first()[0])
        # Whole numbers below 2^53 are exact as doubles, which multiply faster.
        self.exact = np.float64 if self.longest < 2**53 else np.int64
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("label", "x").toArrow()
        points = rows_of(sample["x"], size)
        tree, leaves = fit_tree(level(points, self.longest))
        self._sample = spark.sparkContext.broadcast(
            (points.astype(self.exact), sample["label"].to_numpy(), tree))
        first = Window.partitionBy(*KEYS).orderBy("vec_id")
        candidates = (vectors.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= copies)
                      .select("vec_id", "label", "x"))
        self.placed = materialize(self._place(candidates))
        self.tree = spark.sparkContext.broadcast(self._measured(tree))
        self.rows = self._sizes(self.placed, leaves)

    def _place(self, candidates: DataFrame) -> DataFrame:
        size, longest, sample = self.size, self.longest, self._sample

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = copy.deepcopy(sample.value[2])
            for batch in batches:
                leaves = tree.place(level(rows_of(batch["x"], size), longest))
                yield pa.record_batch([pa.array(leaves), *batch.columns], ["leaf", *batch.schema.names])

        schema = candidates.withColumn("leaf", F.lit(0)).select("leaf", *candidates.columns).schema
        return candidates.mapInArrow(place, schema)

    def _measured(self, tree: Node) -> Node:
        """The tree with the distances from its split points to all placed vectors."""
        size, longest, sample = self.size, self.longest, self._sample

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = copy.deepcopy(sample.value[2])
            for batch in batches:
                own.place(level(rows_of(batch["x"], size), longest))
            for node in own.nodes():
                point, child = np.nonzero(np.isfinite(node.least))
                yield pa.record_batch({
                    "node": pa.array(np.full(len(point), node.number)), "point": pa.array(point),
                    "child": pa.array(child), "least": pa.array(node.least[point, child]),
                    "most": pa.array(node.most[point, child])})

        ranges = (self.placed.select("x").mapInArrow(measure, "node long, point long, child long, least double, most double")
                  .groupBy("node", "point", "child").agg(F.min("least").alias("least"), F.max("most").alias("most")))
        nodes = {node.number: node for node in tree.nodes()}
        for row in ranges.collect():
            nodes[row.node].least[row.point, row.child] = row.least
            nodes[row.node].most[row.point, row.child] = row.most
        return tree

    @staticmethod
    def _sizes(table: DataFrame, leaves: int) -> np.ndarray:
        """Rows of the table in each leaf."""
        sizes = np.zeros(leaves, np.int64)
        for row in table.groupBy("leaf").count().collect():
            sizes[row["leaf"]] = row["count"]
        return sizes

    def _route(self, asked: DataFrame, same_label: bool, count: int) -> DataFrame:
        """Each anchor once for every leaf that may hold results, its windows narrowed.

        The ``count``-th best of the sampled vectors in a window is no better than that of all.
        """
        size, longest, exact, sample, tree = self.size, self.longest, self.exact, self._sample, self.tree

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            points, labels, _ = sample.value
            for batch in batches:
                for first in range(0, len(batch), 256):
                    part = batch.slice(first, 256)
                    x = rows_of(part["x"], size)
                    scores = x.astype(exact) @ points.T
                    fits = (part["label"].to_numpy(zero_copy_only=False)[:, None] == labels) == same_label
                    least, most = ([list(row) for row in part[name].to_pylist()] for name in ("least", "most"))
                    for k, windows in enumerate(zip(least, most)):
                        for place, (low, high) in enumerate(zip(*windows)):
                            inside = scores[k][fits[k] & (scores[k] >= low) & (scores[k] <= high)]
                            if len(inside) >= count:
                                least[k][place] = int(np.partition(inside, -count)[-count])
                    own = np.einsum("ij,ij->i", x.astype(np.float64), x.astype(np.float64))
                    near, far = (np.sqrt(np.maximum(own + longest - 2.0 * np.array([pick(row) for row in bounds], np.float64), 0))
                                 for pick, bounds in ((max, most), (min, least)))
                    asked_rows = np.column_stack((x.astype(np.float64), np.zeros(len(x))))
                    slack = SLACK * math.sqrt(max(longest, 1))
                    narrowed = part.set_column(part.schema.get_field_index("least"), "least",
                                               pa.array(least, pa.list_(pa.int64())))
                    for rows, leaf in tree.value.reach(asked_rows, near, far, slack):
                        found = narrowed.take(pa.array(rows))
                        yield pa.record_batch([pa.array(np.full(len(rows), leaf, np.int32)), *found.columns],
                                              ["leaf", *found.schema.names])

        schema = asked.withColumn("leaf", F.lit(0)).select("leaf", *asked.columns).schema
        return asked.mapInArrow(route, schema)

    def best(self, asked: DataFrame, same_label: bool, count: int) -> DataFrame:
        """The ``count`` highest scores in each window of each anchor, ties by smaller ``vec_id``.

        ``asked`` has ``KEYS``, ``label``, ``x``, and arrays ``least`` and ``most`` with the bounds
        of the windows; a result names its window by ``most``. Only vectors of the same label
        count, or only those of other labels. Large leaves are cut into parts and their anchors
        into blocks; each block meets each part in a group of bounded size.
        """
        routed = materialize(self._route(asked, same_label, count))
        asked_rows = self._sizes(routed, len(self.rows))
        parts, blocks = (F.array(*[F.lit(max(1, math.ceil(int(n) / most))) for n in sizes])
                         for sizes, most in ((self.rows, LEAF_PART), (asked_rows, ANCHOR_BLOCK)))
        visited = F.array(*[F.lit(bool(n)) for n in asked_rows])
        every = lambda number: F.explode(F.sequence(F.lit(0), number - 1))
        own = lambda numbers, key: F.pmod(F.xxhash64(key), numbers[F.col("leaf")]).cast("int")
        left = (routed.withColumn("block", own(blocks, "key2")).withColumn("part", every(parts[F.col("leaf")])))
        right = (self.placed.where(visited[F.col("leaf")]).withColumn("part", own(parts, "vec_id"))
                 .withColumn("block", every(blocks[F.col("leaf")])))
        size, exact = self.size, self.exact

        def compare(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
            found = [[] for _ in range(4)]
            if len(anchors) and len(vectors):
                vectors = vectors.sort_by("vec_id")
                scores = (rows_of(anchors["x"], size).astype(exact) @ rows_of(vectors["x"], size).astype(exact).T)
                fits = (anchors["label"].to_numpy()[:, None] == vectors["label"].to_numpy()) == same_label
                least, most = anchors["least"].to_pylist(), anchors["most"].to_pylist()
                for place in range(max(map(len, most))):
                    rows = np.array([k for k, windows in enumerate(most) if len(windows) > place])
                    low, high = (np.array([bounds[k][place] for k in rows])[:, None] for bounds in (least, most))
                    here = scores[rows]
                    row, column = best_allowed(here, fits[rows] & (here >= low) & (here <= high), count)
                    for part, values in zip(found, (rows[row], high[row, 0], column, here[row, column])):
                        part.append(values)
            row, high, column, score = (np.concatenate([np.zeros(0, np.int64), *part]).astype(np.int64) for part in found)
            return pa.table({**{name: anchors[name].take(pa.array(row)) for name in KEYS}, "most": high,
                             "vec_id": vectors["vec_id"].take(pa.array(column)), "score": score})

        near = left.groupBy("leaf", "part", "block").cogroup(right.groupBy("leaf", "part", "block")).applyInArrow(compare, FOUND)
        order = Window.partitionBy(*KEYS, "most").orderBy(F.desc("score"), "vec_id")
        return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        near_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Scores are inner products of the
    vectors in steps of 1/256, higher ones first, ties by smaller ``vec_id``. An anchor's
    positives are its first ``positives`` other rows of the same label. Negatives score at most
    as high as the positive, and at least ``near_percent`` of that; the first ``negatives`` are
    returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, with null or non-finite components, of another length
    than the commonest one, or so long that scores would not fit into 64 bits take no part. Of
    rows that repeat an id, one takes part. Equal vectors of one label are searched once.
    """
    spark = vectors.sparkSession
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
              .select(F.col("vec_id").cast("long"), "label", in_steps(F.col("embedding")).alias("x"),
                      is_anchor.alias("is_anchor")))
    usable, size = of_common_length(usable, "x")
    squared = F.aggregate("x", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = materialize(
        usable.withColumn("squared", squared).where(F.col("squared") < MOST_SQUARED_LENGTH).dropDuplicates(["vec_id"])
        .withColumns({"key": F.xxhash64("x", "label"), "key2": F.xxhash64(F.lit(1), "x", "label")}))
    if usable.isEmpty():
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    search = Search(usable, size, max(positives + 1, negatives))
    anchors = usable.where("is_anchor").select("vec_id", "label", "x", *KEYS)
    distinct = materialize(anchors.drop("vec_id").dropDuplicates(KEYS))
    everything = distinct.withColumns({"least": F.array(F.lit(LOWEST)), "most": F.array(F.lit(-LOWEST))})
    # One more than asked for, as each anchor leaves out itself.
    near = (search.best(everything, True, positives + 1).groupBy(*KEYS)
            .agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near")))
    near = materialize(near)
    # A window has room only below a positive's score of zero or more.
    scores = F.array_distinct(F.transform(F.filter("near", lambda x: x["score"] >= 0), lambda x: x["score"]))
    windows = (distinct.join(near, KEYS).withColumn("most", scores).where(F.size("most") > 0).drop("near")
               .withColumn("least", F.transform("most", lambda x: x - F.call_function("div", x * (100 - near_percent), F.lit(100)))))
    hard = (search.best(windows, False, negatives).groupBy(*KEYS, F.col("most").alias("score"))
            .agg(F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("negative_id"),
                                                      F.col("score").alias("negative_score")))).alias("hard")))
    pairs = near.select(*KEYS, F.explode("near").alias("found")).select(*KEYS, "found.*")
    found = materialize(pairs.join(hard, [*KEYS, "score"], "left").groupBy(*KEYS)
                        .agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score", "hard"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("anchor_id")), 1, positives)
    return (anchors.select(F.col("vec_id").alias("anchor_id"), *KEYS).join(found, KEYS)
            .select("anchor_id", F.explode(others).alias("positive"))
            .select("anchor_id", "positive.*").select("*", F.explode("hard").alias("negative"))
            .select("anchor_id", F.col("vec_id").alias("positive_id"), "negative.rank", "negative.negative_id",
                    F.col("score").alias("positive_score"), "negative.negative_score"))
