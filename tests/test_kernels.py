"""Numeric kernels against the worked examples and brute-force versions."""

import itertools

import numpy as np
import pytest

from phenoflow.functions import dtw, hdbscan, savgol


def test_savgol_impulse():
    out = savgol.smooth_values(np.array([0, 0, 0, 35, 0, 0, 0], dtype=float), 5, 2)
    assert np.allclose(out, [-5, 6, 12, 17, 12, 6, -5], atol=1e-5)


def test_savgol_keeps_polynomials_and_short_series():
    quad = np.array([0, 1, 4, 9, 16], dtype=float)
    assert np.allclose(savgol.smooth_values(quad, 5, 2), quad, atol=1e-5)
    short = np.array([1, 5, 2, 8], dtype=float)
    assert np.allclose(savgol.smooth_values(short, 5, 2), short)
    cubic = np.arange(40, dtype=float) ** 3 / 1000
    assert np.allclose(savgol.smooth_values(cubic, 31, 3), cubic, rtol=1e-5, atol=1e-4)


def test_savgol_matches_direct_windows_and_keeps_leading_gaps():
    rng = np.random.default_rng(3)
    x = rng.normal(size=120)
    assert np.allclose(savgol.smooth_values(x, 31, 2), savgol.smooth_window(x, 31, 2).astype(np.float32))
    gap = np.concatenate([[np.nan, np.nan], x[:40]])
    out = savgol.smooth_values(gap, 11, 3)
    assert np.isnan(out[:2]).all()
    assert np.allclose(out[2:], savgol.smooth_window(x[:40], 11, 3).astype(np.float32))


@pytest.mark.parametrize("window,order", [(4, 2), (5, 5), (0, 0)])
def test_savgol_rejects_bad_parameters(window, order):
    with pytest.raises(ValueError):
        savgol.check_parameters(window, order)


@pytest.mark.parametrize("a,b,expected", [
    ([0, 1, 2, 1, 0], [0, 0, 1, 2, 1], 1.0),
    ([0, 0, 0], [1, 1, 1], np.sqrt(3)),
    ([0, 2, 0], [0, 5, 0], 3.0),
])
def test_dtw_examples(a, b, expected):
    assert dtw.dtw_many(np.array([a], float), np.array([b], float))[0] == pytest.approx(expected)
    assert dtw.dtw_pair(a, b) == pytest.approx(expected)
    assert dtw.dtw_pair([1, 2, 3], [1, 2, 2, 3]) == 0


def test_dtw_batch_matches_recurrence_and_properties():
    rng = np.random.default_rng(7)
    x, y = rng.normal(size=(300, 23)), rng.normal(size=(300, 23))
    got = dtw.dtw_many(x, y)
    assert np.allclose(got, [dtw.dtw_pair(x[p], y[p]) for p in range(300)])
    assert np.allclose(got, dtw.dtw_many(y, x))
    assert np.all(got <= np.sqrt(((x - y) ** 2).sum(axis=1)) + 1e-12)
    assert np.allclose(dtw.dtw_many(x, x), 0)


def _line(points, mcs, ms, eps):
    n = len(points)
    d = np.abs(np.subtract.outer(points, points)).astype(float)
    core = np.sort(d, axis=1)[:, min(ms, n - 1)]
    a, b, w = [], [], []
    for i, j in itertools.combinations(range(n), 2):
        a.append(i)
        b.append(j)
        w.append(max(core[i], core[j], d[i, j]))
    a, b, w = np.array(a), np.array(b), np.array(w)
    keep = hdbscan.spanning_forest(a, b, w)
    labels = hdbscan.cluster_labels(range(n), a[keep], b[keep], w[keep], mcs, eps)
    return core, sorted(w[keep]), [labels[i] for i in range(n)]


def test_hdbscan_worked_examples():
    core, weights, labels = _line([0, 1, 2, 10, 11, 12, 50], 3, 2, 0.05)
    assert list(core) == [2, 1, 2, 2, 1, 2, 39]
    assert weights == [2, 2, 2, 2, 8, 39]
    assert labels == [0, 0, 0, 1, 1, 1, -1]
    assert _line([0, 1, 2, 6, 7, 8, 100, 101, 102], 3, 2, 0)[2] == [0, 0, 0, 1, 1, 1, 2, 2, 2]
    assert _line([0, 1, 2, 6, 7, 8, 100, 101, 102], 3, 2, 5)[2] == [0, 0, 0, 0, 0, 0, 1, 1, 1]
    assert _line([0, 1, 2, 3, 4], 3, 2, 0.05)[2] == [-1] * 5


def test_spanning_forest_is_minimal():
    rng = np.random.default_rng(11)
    n = 30
    a, b = map(np.array, zip(*itertools.combinations(range(n), 2)))
    w = rng.integers(0, 5, size=len(a)).astype(float)  # many ties
    keep = hdbscan.spanning_forest(a, b, w)
    assert len(keep) == n - 1
    # Prim's algorithm on the same graph gives the same total weight.
    m = np.full((n, n), np.inf)
    m[a, b] = w
    m[b, a] = w
    seen, total, best = {0}, 0.0, m[0].copy()
    while len(seen) < n:
        best[list(seen)] = np.inf
        v = int(np.argmin(best))
        total += best[v]
        seen.add(v)
        best = np.minimum(best, m[v])
    assert w[keep].sum() == pytest.approx(total)


def test_every_cluster_has_min_size():
    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.normal(0, 1, 20), rng.normal(30, 1, 15), [100.0]])
    labels = _line(pts, 5, 3, 0.0)[2]
    sizes = {c: labels.count(c) for c in set(labels) if c >= 0}
    assert sizes and all(s >= 5 for s in sizes.values())
