"""The run pipeline on the smallest data set, checked against brute-force versions."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from phenoflow.functions import dtw, hdbscan
from phenoflow.operators.requests import DISTANCE_KEY
from phenoflow.plans import jobs
from phenoflow.plans.study import Study
from phenoflow.sources.published import PublishedTables


@pytest.fixture(scope="module")
def study(spark, data_root):
    return Study(spark, os.path.join(data_root, "sf0.001"))


def test_distances_match_brute_force(study):
    filled = study.filled.collect()
    assert filled, "the smallest data set has clustering requests with selections"
    for row in filled:
        assert None not in row["series"] and len(row["series"]) == row["n_dates"]
    by_key = {}
    for r in filled:
        by_key.setdefault(tuple(r[k] for k in DISTANCE_KEY), {})[r["location_no"]] = np.array(r["series"], float)
    got = {(tuple(r[k] for k in DISTANCE_KEY), r["a"], r["b"]): r["distance"]
           for r in study.key_distances.collect()}
    expected = 0
    for key, members in by_key.items():
        ids = sorted(members)
        expected += len(ids) * (len(ids) - 1) // 2
        for a, b in itertools.islice(itertools.combinations(ids, 2), 200):
            assert got[(key, a, b)] == pytest.approx(dtw.dtw_pair(members[a], members[b]))
    assert len(got) == expected


def test_labels_match_single_task_version(study):
    runs = {r["run_id"]: r for r in study.runs.collect()}
    dist = study.key_distances.collect()
    sizes = {tuple(r[k] for k in DISTANCE_KEY): r["n_series"] for r in study.key_sizes.collect()}
    labels = {}
    for r in study.labels.collect():
        labels.setdefault(r["run_id"], {})[r["location_no"]] = r["cluster_id"]
    tree_weights = {}
    for r in study.tree.collect():
        tree_weights.setdefault(r["run_id"], []).append(r["mr"])
    for run_id, run in runs.items():
        key = tuple(run[k] for k in DISTANCE_KEY)
        edges = [(r["a"], r["b"], r["distance"]) for r in dist if tuple(r[k] for k in DISTANCE_KEY) == key]
        nodes = sorted({x for e in edges for x in e[:2]})
        if len(nodes) < 2:
            continue
        n = sizes[key]
        k = min(run["min_samples"], n - 1)
        near = {v: sorted(d for a, b, d in edges if v in (a, b)) for v in nodes}
        core = {v: near[v][k - 1] for v in nodes}
        a = np.array([e[0] for e in edges])
        b = np.array([e[1] for e in edges])
        w = np.array([max(core[x], core[y], d) for x, y, d in edges])
        keep = hdbscan.spanning_forest(a, b, w)
        assert sorted(w[keep]) == pytest.approx(sorted(tree_weights[run_id]))
        want = hdbscan.cluster_labels(nodes, a[keep], b[keep], w[keep], run["min_cluster_size"], run["epsilon"])
        assert labels[run_id] == want


def test_store_reuse_and_relabel(study, tmp_path):
    store = PublishedTables(study.spark, str(tmp_path))
    first = jobs.store_distances(study, store)
    published = store.publications().count()
    again = jobs.store_distances(study, store)
    assert first.count() == again.count() == study.key_distances.count()
    assert store.publications().count() == published  # nothing was computed or written again
    assert len(store.parts("distances")) == len(store.parts("workload")) == study.distance_keys.count()
    relabelled = sorted(tuple(r) for r in jobs.recluster_from_store(study, store).collect())
    direct = sorted(tuple(r) for r in study.cluster_runs.collect())
    assert relabelled == direct


def test_a_changed_selection_keeps_the_other_distances(study, tmp_path):
    store = PublishedTables(study.spark, str(tmp_path))
    jobs.store_distances(study, store)
    before = store.parts("distances")
    session = study.filled.first()["session_id"]
    changed = Study(study.spark, study.tables.root)
    changed.__dict__.update({k: v for k, v in study.__dict__.items() if k in ("selection", "observations", "runs", "key_rows")})
    dropped = study.filled.filter(F.col("session_id") == session).agg(F.min("location_no")).first()[0]
    changed.__dict__["filled"] = study.filled.filter((F.col("session_id") != session) | (F.col("location_no") != dropped))
    jobs.store_distances(changed, store)
    new = set(store.parts("distances")) - set(before)
    assert new and all(part.startswith(f"{session}-") for part in new)


def test_a_stopped_batch_leaves_no_run_out_and_writes_none_twice(study, tmp_path, monkeypatch):
    store, write, calls = PublishedTables(study.spark, str(tmp_path)), jobs.write_reports, []

    def write_once(part, to):
        if calls:
            raise RuntimeError("stopped for the test")
        calls.append(part)
        write(part, to)

    monkeypatch.setattr(jobs, "write_reports", write_once)
    with pytest.raises(RuntimeError):
        jobs.run_batch(study, store, runs_at_once=1)
    monkeypatch.setattr(jobs, "write_reports", write)
    done = store.parts("labels")
    assert 0 < len(done) < study.runs.count()
    labels = jobs.run_batch(study, store, runs_at_once=1)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(labels) == rows(study.cluster_runs.select(*labels.columns))
    assert done.items() <= store.parts("labels").items()  # finished runs stay as they were written
    assert store.publications().filter("name = 'labels'").count() == study.runs.count()
    assert rows(jobs.read_reports(store, "cluster_profile")) == rows(study.profile.select(*jobs.read_reports(store, "cluster_profile").columns))
    rejected = store.read("rejected", jobs.REJECTED)
    assert rows(rejected) == rows(study.requests.filter("not valid").select(*rejected.columns))
    for name in jobs.REPORTS:
        assert set(store.parts(name)) == {str(r["run_id"]) for r in study.runs.collect()}
