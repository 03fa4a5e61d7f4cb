"""Density settings and nearest curves against plain versions, on numbers made up for the tests."""

import datetime as dt
import itertools

import numpy as np
import pytest

from phenoflow.functions import dtw, hdbscan
from phenoflow.operators import classification


def test_the_sweep_counts_what_each_setting_labels():
    rng = np.random.default_rng(5)
    sizes, epsilons = range(2, 8), [k / 50 for k in range(26)]
    for trial in range(12):
        n = int(rng.integers(2, 60))
        points = np.round(rng.normal(size=(n, 2)) + 3 * rng.integers(0, 3, (n, 1)), 1 if trial % 2 else 9)  # rounded ones tie
        a, b = np.triu_indices(n, 1)
        w = np.linalg.norm(points[a] - points[b], axis=1) / 10
        keep = hdbscan.spanning_forest(a, b, w)
        found = hdbscan.sweep_counts(range(n), a[keep], b[keep], w[keep], sizes, epsilons)
        assert [(s, e) for s, e, _, _ in found] == list(itertools.product(sizes, epsilons))
        for size, epsilon, clusters, noise in found:
            labels = list(hdbscan.cluster_labels(range(n), a[keep], b[keep], w[keep], size, epsilon).values())
            assert (clusters, noise) == (len(set(labels) - {-1}), labels.count(-1))


def _series(rng, n):
    return [np.round(np.sin(np.arange(rng.integers(1, 40)) / 5 + rng.random()) * rng.random() + rng.integers(0, 3), 1) for _ in range(n)]


def test_nearest_curves_match_all_distances():
    rng = np.random.default_rng(6)
    series, curves = _series(rng, 150), _series(rng, 12)
    curves += [curves[2], np.array([0.5])]
    nearest, distance, computed = dtw.nearest_curves(series, curves)
    for s, c, d in zip(series, nearest, distance):
        plain = [dtw.dtw_pair(s, curve) for curve in curves]
        assert d == pytest.approx(min(plain)) and plain[c] == min(plain) and min(plain) not in plain[:c]
    assert computed < 0.6 * len(series) * len(curves)  # the others were passed over by their bounds


def test_series_go_to_the_nearest_cluster_of_their_runs(spark, monkeypatch):
    monkeypatch.setattr(classification, "SERIES_PER_TASK", 10)
    rng = np.random.default_rng(7)
    series, means = _series(rng, 60), _series(rng, 5)
    rows = [("ab"[i % 2], i, s.tolist()) for i, s in enumerate(series)]
    day = dt.date(2023, 1, 1)
    clusters = [(1, 0, "a"), (1, 1, "a"), (2, 0, "a"), (3, 0, "b"), (3, 4, "b")]
    profile = [(run, c, day + dt.timedelta(days=2 * i), float(v)) for (run, c, _), m in zip(clusters, means) for i, v in enumerate(m)]
    profile.append((1, 0, day + dt.timedelta(days=1), None))
    curves = classification.cluster_curves(spark.createDataFrame(profile, "run_id long, cluster_id int, obs_date date, mean double"))
    season = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "run_id long, season string")
    found = classification.classify_series(
        spark.createDataFrame(rows, "season string, location_no long, curve array<double>"), curves.join(season, "run_id"), ["season"])
    expected = {}
    for key, i, values in rows:
        for run in {r for r, _, s in clusters if s == key}:
            expected[run, i] = min((dtw.dtw_pair(values, m), c) for (r, c, _), m in zip(clusters, means) if r == run)
    assert {(r["run_id"], r["location_no"]): (pytest.approx(r["distance"]), r["cluster_id"]) for r in found.collect()} == expected
