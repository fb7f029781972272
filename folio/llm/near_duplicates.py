"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Independent trees branch them: in each node, some
minwise tokens are chosen, and documents that share a chosen token go on to a common child
(Christiani and Pagh, "Set Similarity Search Beyond MinHash", STOC 2017). Similar documents
meet in a small node of some tree almost surely, and nodes are compared there.

Three things keep the work in proportion to the input, however large a group of copies is.
Equal sets are one document. In each node, everybody is first compared with its most central
member, which joins most near copies of one text; a node whose members are then connected
anyway is finished. And only documents of different groups are compared in the rest. All
links are confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.text_kernels import map_texts, mix, shingles, text_chunks
from folio.operators.graph import connected_components
from folio.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
RECALL = 0.9999
# Minwise tokens in a document's sketch; trees choose theirs from these.
SKETCH = 64
# Pairs whose sketches agree in fewer tokens than this share are no candidates. Links of
# similarity 0.75 agree in less with a probability of about 3 in 10 million.
LEAST_AGREEMENT = 0.47
# A node is the documents that agree in so many chosen tokens. Documents of nodes that are
# too large branch on, in new trees and by more tokens.
BRANCHINGS = (1, 2, 4)
# Nodes up to this size are compared; documents of larger ones branch on. Nodes that are still
# larger after the last branching are compared as well.
SMALL_NODE = 4096
# Larger nodes than this are compared in pieces of this size.
PIECE = 1024
# A piece of a node with more likely pairs than this for each member is crowded.
CROWDED = 2
# Crowded pieces are compared by up to twice as many shingles of each set. Samples of sets of
# similarity 0.75 agree in less than this share with a probability of about 1 in 10 million.
SAMPLE = 1024
LEAST_SAMPLED_PERCENT = 68
# Ids or pairs up to this many are sent to every executor, so that texts need no shuffle.
BROADCAST_IDS = 500_000

_ROUND = np.random.default_rng(4).integers(0, 2**32, (2, SKETCH), dtype=np.uint32)
_FACTORS, _MASKS = _ROUND[0] | 1, _ROUND[1]


def sized(ids: DataFrame) -> DataFrame:
    """Stored ids, marked for a broadcast join if they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest value of each set under each of the sketch's hash functions."""
    sizes = np.diff(bounds)
    out = np.zeros((len(sizes), SKETCH), np.uint32)
    filled = sizes > 0
    if filled.any():
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(SKETCH):
            value = (short ^ _MASKS[k]) * _FACTORS[k]
            out[filled, k] = np.minimum.reduceat(value ^ (value >> 15), bounds[:-1][filled])
    return out


def pack_tokens(tokens: np.ndarray) -> bytes:
    """A sketch as bytes: the lower halves of all tokens, then the upper ones.

    The lower halves are enough to compare two sketches, and half as much to shuffle.
    """
    return tokens.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()


def _token(place: int) -> list[Column]:
    """Both halves of one token of ``sketch``."""
    return [F.substring("sketch", 2 * (half * SKETCH + place) + 1, 2) for half in (0, 1)]


def _halves() -> Column:
    """The lower halves of all tokens of ``sketch``."""
    return F.substring("sketch", 1, 2 * SKETCH)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a fingerprint of the shingle set, and its ``sketch``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch["text"]):
                hashes, bounds = shingles(texts, SHINGLE_WORDS)
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes))))
                other = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(~hashes))))
                marks = np.stack([x[bounds[1:]] - x[bounds[:-1]] for x in (total, other)], axis=1)
                rows = _sketches(hashes, bounds)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, len(texts)),
                    "n_shingles": np.diff(bounds).astype(np.int64),
                    "set_mark": pa.array([row.tobytes() for row in marks], pa.binary()),
                    "sketch": pa.array([pack_tokens(row) for row in rows], pa.binary())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(
        documents.select("doc_id", "text"), sketch, f"doc_id {kind}, n_shingles long, set_mark binary, sketch binary")


def _full_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and all its shingles, sorted, as an array of numbers, for the documents in ``ids``."""
    documents = documents.select(F.col("doc_id").alias("id"), "text").join(sized(ids), "id", "left_semi")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch["text"]):
                hashes, bounds = shingles(texts, SHINGLE_WORDS)
                yield pa.record_batch({
                    "id": batch["id"].slice(first, len(texts)),
                    "shingles": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                         pa.array(hashes.view(np.int64)))})

    kind = documents.schema["id"].dataType.simpleString()
    return materialize(map_texts(documents, collect, f"id {kind}, shingles array<long>"))


def _branch(documents: DataFrame, tokens: int, recall: float) -> DataFrame:
    """(``node``, ``id``) for each document and tree; nodes agree in ``tokens`` of the sketch.

    There are as many trees as a pair of similarity 0.75 needs to meet with probability
    ``recall``. Documents that are alone in a node are left out of it.
    """
    trees = math.ceil(math.log(1 - recall) / math.log(1 - (SIMILARITY_PERCENT / 100) ** tokens))
    order = np.random.default_rng(tokens)
    places = np.concatenate([order.permutation(SKETCH) for _ in range(-(-trees * tokens // SKETCH))])
    paths = [F.xxhash64(F.lit(tree), *[half for place in places[tree * tokens:(tree + 1) * tokens]
                                       for half in _token(int(place))])
             for tree in range(trees)]
    nodes = materialize(documents.select("id", F.explode(F.array(*paths)).alias("node")))
    shared = materialize(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    return materialize(nodes.join(shared, "node"))


def _candidates(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) whose sizes and sketches allow a link."""
    one, two = (sketches.select(F.col("id").alias(name), _halves().alias(f"sketch_{name}"),
                                F.col("n_shingles").alias(f"n_{name}")) for name in "ab")
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    joined = (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
              .join(one, "a").join(two, "b").where(small * 100 >= large * SIMILARITY_PERCENT))

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch[name].to_pylist()), np.uint16).reshape(-1, SKETCH)
                        for name in ("sketch_a", "sketch_b"))
            near = (one == two).mean(axis=1) >= LEAST_AGREEMENT
            yield batch.select(["a", "b"]).filter(pa.array(near))

    kind = pairs.schema["a"].dataType.simpleString()
    return joined.select("a", "b", "sketch_a", "sketch_b").mapInArrow(agree, f"a {kind}, b {kind}")


def _pieces(members: DataFrame) -> DataFrame:
    """Members of nodes, dealt into groups of bounded size named by ``node``.

    Small nodes stay whole. In larger ones, the members of the largest group, which need not be
    compared with each other, are dealt into parts, and so are all others. Every two parts of
    others meet, and each part of the largest group meets each part of others. So one stranger
    among a million near copies costs no more than a copy of each. Only members of different
    ``side``, or of side 0, are compared.
    """
    columns = ["node", "id", "component", "side"]
    small = members.where(F.col("size") <= PIECE).withColumn("side", F.lit(0)).select(*columns)
    large = materialize(members.where(F.col("size") > PIECE))
    if large.isEmpty():
        return small
    main = materialize(large.groupBy("node", "component").count().groupBy("node")
                       .agg(F.max(F.struct("count", "component")).alias("main")))
    parts = lambda count: F.ceil(count * 2 / PIECE).cast("int")
    large = (large.join(main, "node").withColumn("inner", F.col("component") == F.col("main.component"))
             .withColumns({"inner_parts": parts(F.col("main.count")), "outer_parts": parts(F.col("size") - F.col("main.count"))})
             .withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("inner"), F.col("inner_parts"))
                                       .otherwise(F.col("outer_parts"))).cast("int")))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias("other")
    inner = large.where("inner").select("*", every("outer_parts"))
    outer = large.where(~F.col("inner"))
    met = outer.select("*", every("inner_parts"))
    among = outer.select("*", every("outer_parts"))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return (small
            .unionByName(inner.withColumns({"node": F.xxhash64("node", F.lit(1), "own", "other"), "side": F.lit(1)}).select(*columns))
            .unionByName(met.withColumns({"node": F.xxhash64("node", F.lit(1), "other", "own"), "side": F.lit(2)}).select(*columns))
            .unionByName(among.withColumns({"side": side, "node": F.xxhash64(
                "node", F.lit(2), F.least("own", "other"), F.greatest("own", "other"))}).select(*columns)))


def _compare_nodes(members: DataFrame, sketches: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare the members of each node: distinct pairs of different groups that may be linked.

    Large nodes are cut into pieces, so that no task holds a whole one. The members of a piece
    lie next to each other: each is compared with the next one, the one after that, and so on,
    for all pieces of a batch at once. Pieces with many likely pairs are compared again by their
    shingles.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            node, group, size, side = (table[name].to_numpy()
                                       for name in ("node", "component", "n_shingles", "side"))
            tokens = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, SKETCH)
            piece = np.cumsum(np.append(False, node[1:] != node[:-1]))
            members, likely = np.bincount(piece), np.zeros(piece[-1] + 1, np.int64)
            crowded = np.zeros(len(likely), bool)
            found = [np.zeros((2, 0), np.int64)]
            for step in range(1, len(node)):
                same = piece[step:] == piece[:-step]
                if not same.any():
                    break
                small, large = np.minimum(size[step:], size[:-step]), np.maximum(size[step:], size[:-step])
                one = np.flatnonzero(same & ~crowded[piece[step:]] & (group[step:] != group[:-step])
                                     & ((side[step:] == 0) | (side[step:] != side[:-step]))
                                     & (small * 100 >= large * SIMILARITY_PERCENT))
                one = one[(tokens[one] == tokens[one + step]).mean(axis=1) >= LEAST_AGREEMENT]
                found.append(np.stack((one, one + step)))
                likely += np.bincount(piece[one], minlength=len(likely))
                crowded = likely > CROWDED * members
            one, two = np.concatenate(found, axis=1)
            clear, rest = ~crowded[piece[one]], np.flatnonzero(crowded[piece])
            ids, groups = table["id"].combine_chunks(), table["component"].combine_chunks()
            pairs, left = int(clear.sum()), len(rest)
            yield pa.record_batch({
                "node": pa.array(np.concatenate((np.zeros(pairs, np.int64), node[rest])),
                                 mask=np.arange(pairs + left) < pairs),
                "component": pa.concat_arrays([pa.nulls(pairs, groups.type), groups.take(pa.array(rest))]),
                "a": ids.take(pa.array(np.concatenate((one[clear], rest)))),
                "b": pa.concat_arrays([ids.take(pa.array(two[clear])), pa.nulls(left, ids.type)])})

    kind = members.schema["id"].dataType.simpleString()
    compared = materialize(
        _pieces(members).join(sketches.select("id", "n_shingles", _halves().alias("sketch")), "id").repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(compare, f"node long, component {kind}, a {kind}, b {kind}"))
    crowded = compared.where(F.col("node").isNotNull()).select("node", "component", F.col("a").alias("id"))
    return (compared.where(F.col("node").isNull()).select("a", "b")
            .unionByName(_compare_crowded(crowded, documents)).distinct())


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, sorted by ``node``, cut so that no node is in two tables."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        nodes = table["node"].to_numpy()
        begin = len(nodes) - int(np.argmax(np.append(nodes[::-1] != nodes[-1], True)))
        rest = table.slice(begin)
        if begin:
            yield table.slice(0, begin)
    if rest is not None:
        yield rest


def _compare_crowded(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare the members (``node``, ``id``, ``component``) of each node by their shingles.

    Where many texts are a little less similar than a link needs, sketches cannot tell, and
    the pairs would be too many to hand on. Sets of up to ``SAMPLE`` shingles are compared in
    full. Of larger ones, those shingles are that end in so many zero bits.
    """
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.size("shingles") / SAMPLE))).cast("int")
    if members.isEmpty():
        return members.select(F.col("id").alias("a"), F.col("id").alias("b"))
    samples = (_full_sets(documents, materialize(members.select("id").distinct()))
               .select("id", "shingles", level.alias("level"))
               .select("id", "level", F.expr("filter(shingles, x -> x & (shiftleft(1L, level) - 1) = 0)").alias("sample")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            nodes = table["node"].to_numpy()
            edges = np.flatnonzero(np.concatenate(([True], nodes[1:] != nodes[:-1], [True])))
            for begin, end in zip(edges[:-1], edges[1:]):
                part = table.slice(begin, end - begin)
                one, two = _similar_samples(part["sample"].combine_chunks(), part["level"].to_numpy(),
                                            part["component"].to_numpy())
                ids = part["id"].combine_chunks()
                yield pa.record_batch({"a": ids.take(pa.array(one)), "b": ids.take(pa.array(two))})

    kind = members.schema["id"].dataType.simpleString()
    return (members.join(samples, "id").select("node", "id", "component", "level", "sample")
            .repartition("node").sortWithinPartitions("node").mapInArrow(compare, f"a {kind}, b {kind}"))


def _similar_samples(samples: pa.ListArray, level: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Pairs of rows of different groups whose sampled sets are similar enough."""
    counts = np.diff(samples.offsets.to_numpy())
    values, owner = samples.flatten().to_numpy(), np.repeat(np.arange(len(counts)), counts)
    # Members of similar size are at most one level apart, and meet at the higher one.
    sparser = np.bincount(owner, (values >> level[owner]) & 1 == 0, len(counts))
    _, column, holders = np.unique(values, return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    column, owner = (np.cumsum(holders > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(counts), len(counts)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SAMPLE):
        begin, end = np.searchsorted(column, (first, first + SAMPLE))
        held = np.zeros((len(counts), SAMPLE), np.float32)
        held[owner[begin:end], column[begin:end] - first] = 1
        common += held @ held.T
    size = np.where(level[:, None] < level[None], sparser[:, None], counts[:, None])
    union = size + size.T - common
    exact = np.maximum(level[:, None], level[None]) == 0
    least = np.where(exact, SIMILARITY_PERCENT, LEAST_SAMPLED_PERCENT)
    near = (common * 100 >= union * least) & (np.abs(level[:, None] - level[None]) <= 1)
    return np.stack(np.nonzero(np.triu(near & (group[:, None] != group[None]), 1)))


def _confirm(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough.

    Only sets of candidates are built. If the candidates are few enough, they go to the sets.
    """
    candidates = materialize(candidates)
    either = materialize(candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = _full_sets(documents, either)
    one, two = (sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}")) for name in "ab")
    if candidates.count() <= BROADCAST_IDS:
        candidates = F.broadcast(candidates)
        two = two.join(F.broadcast(candidates.select("b").distinct()), "b", "left_semi")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return (one.join(candidates, "a").join(two, "b")
            .where(common * 100 >= union * SIMILARITY_PERCENT).select("a", "b"))


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``id``, ``component``) after more links between their members.

    Only links between different groups count, so the graph shrinks from round to round.
    """
    one, two = (groups.select(F.col("id").alias(name), F.col("component").alias(of))
                for name, of in (("a", "u"), ("b", "v")))
    edges = materialize(links.join(one, "a").join(two, "b").where(F.col("u") != F.col("v"))
                        .select("u", "v").distinct())
    if edges.isEmpty():
        return groups
    merged = connected_components(edges).select(F.col("node").alias("component"),
                                                F.col("component").alias("merged"))
    return materialize(groups.join(merged, "component", "left")
                       .select("id", F.coalesce("merged", "component").alias("component")))


def _central_pairs(nodes: DataFrame) -> DataFrame:
    """Each member with the most central one of its node, unless they are in one group.

    Whoever shares its nodes with the most others is central: among near copies of a text,
    that is one close to the text itself.
    """
    reach = materialize(nodes.groupBy("id").agg(F.sum("size").alias("reach")))
    chosen = (nodes.join(reach, "id").groupBy("node")
              .agg(F.max(F.struct("reach", "id", "component")).alias("most")))
    chosen = materialize(chosen.select("node", F.col("most.id").alias("b"),
                                       F.col("most.component").alias("other")))
    return (nodes.join(chosen, "node").where(F.col("component") != F.col("other"))
            .select(F.col("id").alias("a"), "b"))


def _open_nodes(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of nodes that hold more than one group, with their ``component``."""
    labelled = materialize(nodes.join(groups, "id"))
    several = (labelled.groupBy("node").agg(F.min("component").alias("least"), F.max("component").alias("most"))
               .where(F.col("least") != F.col("most")).select("node"))
    return materialize(labelled.join(materialize(several), "node"))


def near_duplicates(documents: DataFrame, recall: float = RECALL) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs without ASCII white space, A-Z lower-cased; a document's set are its
    distinct shingles of five words, or its whole word sequence if it is shorter. Documents
    are linked if their sets have a Jaccard similarity of 0.75 or more; ``component_id`` is
    the smallest id reachable over links, and ``kept`` marks that document. Null, empty and
    blank texts have no shingles and are linked with nothing. ``recall`` is the probability
    that a pair of similarity 0.75 meets in a tree. Rows with a null id are left out, and
    rows that repeat an id get one result each.
    """
    documents = documents.where(F.col("doc_id").isNotNull())
    sketched = materialize(sketch_documents(documents))
    filled = sketched.where(F.col("n_shingles") > 0)
    # Equal sets are one document, named by its smallest id.
    classes = materialize(filled.groupBy("set_mark").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")))
    groups = _similar_groups(documents, classes.drop("set_mark"), recall)
    named = materialize(classes.select("set_mark", "id").join(groups, "id", "left")
                        .select("set_mark", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (sketched.join(named, "set_mark", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))


def _similar_groups(documents: DataFrame, classes: DataFrame, recall: float) -> DataFrame:
    """``id`` and ``component`` of the classes that share a node with another one."""
    nodes = _branch(classes, BRANCHINGS[0], recall)
    # Documents that are alone in their nodes are like no other.
    met = materialize(nodes.select("id").distinct())
    groups = met.withColumn("component", F.col("id"))
    for tokens in BRANCHINGS:
        if tokens != BRANCHINGS[0]:
            nodes = _branch(classes.join(sized(large), "id", "left_semi"), tokens, recall)
        central = _central_pairs(_open_nodes(nodes, groups))
        groups = _merge(groups, _confirm(_candidates(central, classes), documents))
        members = _open_nodes(nodes, groups)
        small = members if tokens == BRANCHINGS[-1] else members.where(F.col("size") <= SMALL_NODE)
        groups = _merge(groups, _confirm(_compare_nodes(small, classes, documents), documents))
        large = materialize(members.where(F.col("size") > SMALL_NODE).select("id").distinct())
        if large.isEmpty():
            break
    return groups
