"""Hard negatives against a comparison of all rows, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from phenoflow.llm import hard_negatives


def plain_negatives(rows, every):
    """`rows`: (id, label, vector); anchors are the ids divisible by `every`."""
    fit = sorted((i, l, np.floor(256 * np.array(v, float))) for i, l, v in rows
                 if l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v))
    longest = max(len(v) for _, _, v in fit)
    ids, labels = np.array([i for i, _, _ in fit]), np.array([l for _, l, _ in fit])
    matrix = np.array([np.pad(v, (0, longest - len(v))) for _, _, v in fit])
    out = []
    for a in np.flatnonzero(ids % every == 0):
        score = (matrix @ matrix[a]).astype(int)
        order = np.lexsort((ids, -score))
        for p in [r for r in order if labels[r] == labels[a] and r != a][:5]:
            fitting = [r for r in order if labels[r] != labels[a] and 50 * score[p] <= 100 * score[r] <= 95 * score[p]]
            out += [(ids[a], ids[p], rank, ids[r], score[p], score[r]) for rank, r in enumerate(fitting[:3], 1)]
    return sorted(out)


def _vectors(n, clusters, spread, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, 12))
    v = centres[rng.integers(0, clusters, n)] + spread * rng.normal(size=(n, 12))
    return (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32).astype(float).tolist()


@pytest.mark.parametrize("clusters,spread", [(1, 1.0), (40, 0.1)])
def test_negatives_match_a_full_comparison(spark, monkeypatch, clusters, spread):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 300)  # many cells, pieces, splits and blocks of anchors
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "MOST_CELLS", 5)
    rng = np.random.default_rng(1)
    vectors = _vectors(3000, clusters, spread, 2)
    vectors[100:700] = [vectors[100]] * 600  # one vector holds a fifth of the rows
    rows = [(i, int(rng.integers(0, 4)), v) for i, v in enumerate(vectors)]
    rows += [(4000, None, vectors[0]), (4010, 1, None), (4020, 1, []), (4030, 1, [None] * 12), (4040, 1, [float("nan")] * 12),
             (4050, 1, [float("inf")] + [0.0] * 11), (4060, 1, vectors[5][:3]), (4070, 9, vectors[7]), (4080, 2, [0.0] * 12)]
    # further columns have the names of intermediate ones, and must not matter
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, label int, embedding array<double>, id int, cell int")
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(rows, 10)
    assert hard_negatives.mine_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_subtrees_out_of_reach_are_passed_over():
    vectors = np.column_stack([np.array(_vectors(4000, 50, 0.05, 3)), np.zeros(4000)])
    points = hard_negatives.spread_points(vectors[:400], 50)
    child, split = hard_negatives.Split.ranges(points, vectors)
    scores = vectors[:100] @ vectors.T
    low = np.sort(scores, axis=1)[:, -5:-4]
    base = (vectors[:100] ** 2).sum(axis=1)[:, None] + 1.0
    visits = split.meets(vectors[:100], *hard_negatives.rings(base, low, np.full_like(low, np.inf)))
    assert all(visits[a, child[r]] for a, r in zip(*np.nonzero(scores >= low)))
    assert visits.mean() < 0.2
