"""Crop calendar, cluster separation and streamed selections against plain versions, on rows made up for the tests."""

import datetime as dt
import random
import statistics

import pytest

from phenoflow.operators import cycles, series
from phenoflow.operators.selection import selection_edits
from phenoflow.operators.separation import cluster_quality
from phenoflow.sources.published import PublishedTables
from phenoflow.sources.tables import ACTIONS_SCHEMA
from phenoflow.streaming import selections

DAY = dt.date(2023, 1, 1)


def test_calendar_counts_what_each_field_does(spark):
    rng = random.Random(8)
    rows = [(season, i, f"LOC_{i:04d}", 0.0, 0.0, i, 0, DAY + dt.timedelta(days=3 * k + i), rng.choice([None, rng.random()]))
            for season in ("2023", "2024") for i in range(12) for k in range(12)]
    observations = spark.createDataFrame(
        rows, "season string, location_no long, location_id string, lat double, lon double, grid_row int, grid_col int, obs_date date, value double")
    found = {(r["season"], r["obs_date"]): tuple(r)[2:] for r in cycles.crop_calendar(cycles.curves_with_cycles(observations, 5, 2)).collect()}
    crops = [r.asDict() for r in cycles.growing_cycles(observations, 5, 2).collect()]
    assert len(crops) > 20
    expected = {}
    for season in ("2023", "2024"):
        smooth = series.smooth_season(observations, season, 5, 2).where("value_smooth is not null").collect()
        for day in {r["obs_date"] for r in smooth}:
            mine = [c for c in crops if c["season"] == season]
            within = lambda a, b: len({c["location_no"] for c in mine if c[a] <= day < c[b]})
            expected[season, day] = (
                sum(r["obs_date"] == day for r in smooth), within("start_date", "peak_date"), within("peak_date", "end_date"),
                *[sum(c[k] == day for c in mine) for k in ("start_date", "peak_date", "end_date")])
    assert found == expected


def test_separation_matches_the_definition(spark):
    rng = random.Random(9)
    labels = [(1, 1, 0), (1, 2, 0), (1, 3, 1), (1, 4, 1), (1, 5, -1)] + [(2, i, rng.randrange(-1, 3)) for i in range(30)] + [(3, 1, -1), (3, 2, -1)]
    far = lambda run, a, b: (1.0 if (a <= 2) == (b <= 2) else 4.0) if run == 1 else float(rng.randrange(4))
    of = {(run, i): c for run, i, c in labels}
    distances = {(run, a, b): far(run, a, b) for run, a in of for other, b in of if run == other and a < b}
    out = {(r["run_id"], r["cluster_id"]): r for r in cluster_quality(
        spark.createDataFrame([(*k, d) for k, d in distances.items()], "run_id long, a long, b long, distance double"),
        spark.createDataFrame([(run, i, f"L{i}", c) for run, i, c in labels], "run_id long, location_no long, location_id string, cluster_id int")).collect()}
    assert (out[1, 0]["silhouette"], out[1, 1]["silhouette"], out[1, 0]["representative_no"], out[1, 1]["representative_id"]) == (0.75, 0.75, 1, "L3")
    assert set(out) == {(run, c) for run, _, c in labels if c >= 0}
    for (run, cluster), r in out.items():
        members = [i for (x, i), c in of.items() if x == run and c == cluster]
        to = lambda i, c: statistics.mean(distances[run, min(i, j), max(i, j)] for (x, j), k in of.items() if x == run and k == c and j != i)
        inside = {i: to(i, cluster) for i in members}
        outside = {i: min(to(i, c) for c in {c for (x, _), c in of.items() if x == run and c >= 0} - {cluster}) for i in members}
        widths = [(outside[i] - inside[i]) / (max(inside[i], outside[i]) or 1) for i in members]
        assert r["n_locations"] == len(members) and r["silhouette"] == pytest.approx(statistics.mean(widths))
        assert r["representative_no"] == min(members, key=lambda i: (round(inside[i], 9), i))


def test_late_and_repeated_actions_end_in_the_same_selection(spark, tmp_path, monkeypatch):
    rng = random.Random(10)
    places = [("2023", 20 * r + c, f"LOC_{20 * r + c:04d}", r, c) for r in range(20) for c in range(20)]
    selectable = spark.createDataFrame(places, "season string, location_no long, location_id string, grid_row int, grid_col int")
    log = []
    for session in range(6):
        for seq in range(1, 9):
            action = rng.choice(["paint", "paint", "erase", "random", "ids", "clear", "zoom"])
            log.append((session, seq, "2023", action, rng.randrange(20), rng.randrange(20), rng.choice([None, 2, 5, 0]), 7, seq,
                        '["LOC_0003", "LOC_0017"]' if action == "ids" else None, dt.datetime(2024, 1, seq)))
    arriving = log + rng.sample(log, 12)
    rng.shuffle(arriving)
    for at in range(0, len(arriving), 20):
        spark.createDataFrame(arriving[at: at + 20], ACTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
    store, publish = PublishedTables(spark, f"{tmp_path}/store"), PublishedTables.publish

    def publish_and_stop(self, entries, note=None):
        publish(self, entries, note)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as stopping, pytest.raises(Exception):
        stopping.setattr(PublishedTables, "publish", publish_and_stop)
        selections.follow_actions(store, selectable, f"{tmp_path}/log")
    assert selections.current_selections(store).count() > 0
    selections.follow_actions(store, selectable, f"{tmp_path}/log")
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(selections.current_selections(store)) == rows(selection_edits(spark.createDataFrame(log, ACTIONS_SCHEMA), selectable))
