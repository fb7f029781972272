"""Whitening and hard negatives on small vectors, against plain loops and numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import hard_negatives, whitening

VECTORS = "vec_id long, embedding array<float>, label int, x string, n int"


def made_vectors(seed, rows=240, size=6, copies=40):
    """Made-up vectors with equal ones, ties, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, size))
    found = [(k, (centres[k % 4] + rng.normal(size=size) / 3).tolist(), int(rng.integers(3))) for k in range(rows)]
    found += [(1000 + k, found[0][1], k % 2) for k in range(copies)]
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [1.0], []]
    found += [(2000 + k, vector, 1) for k, vector in enumerate(odd)] + [(3000, [0.0] * size, None)]
    return [(*row, "x", 1) for row in found]


def in_steps(vector):
    return [int(np.floor(np.float64(np.float32(c)) * 256)) for c in vector]


def takes_part(vector):
    return vector is not None and len(vector) == 6 and all(c is not None and np.isfinite(c) for c in vector)


def test_whitening_equals_numpy(spark):
    rows = made_vectors(1)
    rows += rows[:3]  # repeated rows count once in the fit
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS), 4).orderBy("vec_id", "component").collect()
    usable = sorted((row[0], in_steps(row[1])) for row in rows if takes_part(row[1]))
    fitted = np.array(sorted({tuple(x) for _, x in usable}))
    count, total, mean = len(fitted), fitted.sum(axis=0), fitted.mean(axis=0)
    values, components = np.linalg.eigh((fitted - mean).T @ (fitted - mean) / count)
    assert [(row.vec_id, row.component) for row in got] == sorted((k, c) for k, _ in usable for c in (1, 2, 3, 4))
    of_id = dict(usable)
    for row in got:
        x = of_id[row.vec_id]
        assert row.n == count and row.deviation == sum(int(v) for v in (count * np.array(x) - total)**2)
        place = (x - mean) @ components[:, -row.component] / np.sqrt(values[-row.component])
        assert abs(abs(row.whitened) - abs(place)) < 1e-9
        assert abs(row.explained / (values[-row.component] / values.sum()) - 1) < 1e-9
        assert row.identity_error < 1e-9


def test_whitening_of_few_directions(spark):
    line = [(k, [float(k), 2.0 * k, 0.0], 1, "x", 1) for k in range(5)]
    got = whitening.whiten(spark.createDataFrame(line, VECTORS)).collect()
    assert {(row.component, round(row.explained, 9)) for row in got} == {(1, 1.0)}
    for rows in ([], line[:1] * 3, [(1, None, 1, "x", 1), (2, [], 1, "x", 1)]):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).isEmpty()


def test_deviations_of_large_numbers_are_exact():
    x = np.array([[2**62, -5], [3, 2**61]])
    total = [2**62 + 3, 2**61 - 5]
    assert whitening.squared_deviations(x, 2, total) == [
        sum((2 * int(a) - t)**2 for a, t in zip(row, total)) for row in x]


def expected_negatives(rows, positives=5, negatives=5):
    usable = {row[0]: (in_steps(row[1]), row[2]) for row in rows if takes_part(row[1]) and row[2] is not None}
    for anchor, (x, label) in usable.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(x, y)), other, of) for other, (y, of) in usable.items() if other != anchor)
        for high, positive, _ in [row for row in scores if row[2] == label][:positives]:
            hard = [row for row in scores if row[2] != label and 80 * -high <= 100 * -row[0] <= 100 * -high]
            for rank, (score, negative, _) in enumerate(hard[:negatives], 1):
                yield anchor, positive, rank, negative, -high, -score


@pytest.mark.parametrize("limits", [{}, {"LEAF_SAMPLE": 8, "MOST_CHILDREN": 3, "LEAF_PART": 16, "ANCHOR_BLOCK": 4}],
                         ids=["usual", "small"])
def test_hard_negatives_equal_a_plain_loop(spark, monkeypatch, limits):
    """Smaller limits make a deep tree, whose leaves are cut into parts and their anchors into blocks."""
    for name, limit in limits.items():
        monkeypatch.setattr(hard_negatives, name, limit)
    rows = made_vectors(2)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows + rows[:5], VECTORS), F.col("vec_id") % 10 == 0)
    expected = sorted(expected_negatives(rows))
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_need_anchors_and_labels(spark):
    alike = [(k, [1.0, 0.5], 1, "x", 1) for k in range(20)]
    for rows in ([], alike, [(1, None, 1, "x", 1)]):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 1).isEmpty()


def test_tree_leaves_out_only_what_cannot_be_near():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(3000, 3)) + rng.integers(0, 5, (3000, 1)) * 10
    tree, leaves = hard_negatives.fit_tree(rows)
    home = tree.place(rows)
    near, far = np.full(20, 0.5), np.full(20, 2.0)
    reached = {(k, leaf) for found, leaf in tree.reach(rows[:20], near, far, 1e-9) for k in found}
    gaps = hard_negatives.distances(rows[:20], rows)
    needed = {(k, home[j]) for k, j in zip(*np.nonzero((gaps >= 0.5) & (gaps <= 2)))}
    assert needed <= reached and len(reached) < 20 * leaves / 2
