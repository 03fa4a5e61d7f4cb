"""Ingest and selection on small tables written here, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from phenoflow.operators import ingest, selection
from phenoflow.sources.tables import ACTIONS_SCHEMA, FILES_SCHEMA, READINGS_SCHEMA, Tables


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tiny")
    t = dt.datetime
    files = [
        (1, "exports/ndvi_2023_t000_c00.csv", "2023", 0, 4, t(2024, 1, 1), t(2024, 1, 2)),
        (2, "exports/ndvi_2024_t000_c00.csv", "2024", 0, 2, t(2025, 1, 1), t(2025, 1, 1)),
    ]
    readings = [
        (1, 1, -7.1, 112.3, t(2023, 1, 1), 0.2, None),
        (1, 2, -7.1, 112.3, t(2023, 1, 1, 9, 30), 0.9, None),   # later line, same day
        (1, 3, -7.5, 112.4, t(2024, 1, 1), 0.4, 10.0),          # January date in the 2023 file
        (1, 3, -7.5, 112.4, t(2024, 1, 1), 0.4, 10.0),          # delivered twice
        (2, 1, -7.5, 112.4, t(2024, 1, 1), 0.7, None),          # later file loses
        (2, 2, -7.1, 112.300001, t(2024, 1, 6), 0.5, None),     # twin point in the same cell
        (2, 3, None, 112.3, t(2024, 1, 7), 0.5, None),          # quarantined
        (2, 4, -7.1, 112.3, t(2024, 1, 8), float("nan"), None),  # NaN becomes null
        (9, 1, -7.1, 112.3, t(2024, 1, 9), 0.1, None),          # unknown file
    ]
    _write(spark, folder, "scene_files", files, FILES_SCHEMA)
    _write(spark, folder, "ndvi_readings", readings, READINGS_SCHEMA)
    return Tables(spark, str(folder))


def test_worked_ingest_example(tiny):
    ing = ingest.ingest(tiny)
    obs = {(r["location_id"], str(r["obs_date"])): r for r in ing.observations.collect()}
    assert obs[("LOC_0001", "2023-01-01")]["value"] == 0.2
    jan = obs[("LOC_0000", "2024-01-01")]
    assert (jan["season"], jan["value"], jan["file_id"]) == ("2023", 0.4, 1)
    assert obs[("LOC_0002", "2024-01-06")]["value"] == 0.5
    assert obs[("LOC_0001", "2024-01-08")]["value"] is None
    cells = {r["location_id"]: (r["grid_row"], r["grid_col"]) for r in ing.locations.collect()}
    assert cells == {"LOC_0000": (1, 1), "LOC_0001": (0, 0), "LOC_0002": (0, 0)}
    shape = ing.shape().first()
    assert (shape["grid_rows"], shape["grid_cols"]) == (2, 2)
    assert len(obs) == 4


def test_ids_pad_without_truncating(spark):
    from phenoflow.functions.scalars import location_id
    got = spark.range(1).select(location_id(F.lit(7)), location_id(F.lit(12345))).first()
    assert tuple(got) == ("LOC_0007", "LOC_12345")


def _grid(spark, size=40):
    rows = [("2023", r * size + c, f"LOC_{r * size + c:04d}", r, c) for r in range(size) for c in range(size)]
    return spark.createDataFrame(rows, "season string, location_no long, location_id string, grid_row int, grid_col int")


def _actions(spark, rows):
    t = dt.datetime(2024, 1, 1)
    full = [(s, q, "2023", a, gr, gc, rad, n, seed, payload, t) for s, q, a, gr, gc, rad, n, seed, payload in rows]
    return spark.createDataFrame(full, ACTIONS_SCHEMA)


def test_disc_sizes(spark):
    grid = _grid(spark)
    acts = _actions(spark, [(1, i + 1, "paint", 20, 20, r, None, None, None) for i, r in enumerate([1, 2, 3, 14])]
                    + [(2, 1, " Paint", 0, 0, 3, None, None, None), (2, 2, "erase", 0, 0, 20, None, None, None)])
    counts = {(r["session_id"], r["seq"]): r["count"]
              for r in selection.select_disc(acts, grid).groupBy("session_id", "seq").count().collect()}
    assert counts == {(1, 1): 5, (1, 2): 13, (1, 3): 29, (1, 4): 613, (2, 1): 11}


def test_replay_order_decides(spark):
    grid = _grid(spark)
    acts = _actions(spark, [
        (1, 1, "paint", 10, 10, 2, None, None, None), (1, 2, "erase", 10, 10, 1, None, None, None),
        (2, 1, "erase", 10, 10, 1, None, None, None), (2, 2, "paint", 10, 10, 2, None, None, None),
        (3, 1, "paint", 10, 10, 2, None, None, None), (3, 2, "clear", None, None, None, None, None, None),
        (3, 3, "zoom", None, None, None, None, None, None),
        (4, 1, "paint", 5, 5, 1, None, None, None), (4, 2, "ids", None, None, None, None, None, "[]"),
        (4, 2, "ids", None, None, None, None, None, "[]"),  # logged twice
    ])
    sizes = {r["session_id"]: r["count"] for r in selection.selection_edits(acts, grid).groupBy("session_id").count().collect()}
    assert sizes == {1: 8, 2: 13, 4: 5}


def test_random_draw_is_exact_and_stable(spark):
    grid = _grid(spark, 10)
    acts = _actions(spark, [(1, 1, "random", None, None, None, 30, 5, None),
                            (2, 1, "random", None, None, None, 500, 5, None),
                            (3, 1, "random", None, None, None, 0, 9, None)])
    one = selection.select_random(acts, grid)
    counts = {r["session_id"]: r["count"] for r in one.groupBy("session_id").count().collect()}
    assert counts == {1: 30, 2: 100, 3: 100}
    again = selection.select_random(acts.repartition(3), grid.repartition(7))
    assert sorted(one.collect()) == sorted(again.collect())


def test_id_lists(spark):
    grid = _grid(spark, 5)
    # Payloads below are made up for the test: valid, padded, malformed, object, empty.
    acts = _actions(spark, [
        (1, 1, "ids", None, None, None, None, None, ' ["LOC_0001", "LOC_0001", " loc_0002", 7, "LOC_9999"]\n'),
        (1, 2, "ids", None, None, None, None, None, '["LOC_0003"'),
        (1, 3, "ids", None, None, None, None, None, '{"ids": ["LOC_0004"]}'),
        (1, 4, "ids", None, None, None, None, None, ""),
    ])
    got = selection.selection_from_json(acts, grid).collect()
    assert [(r["seq"], r["location_id"]) for r in got] == [(1, "LOC_0001")]
    problems = selection.selection_audit(acts, grid, selection.selection_edits(acts, grid)).collect()
    assert sorted((r["seq"], r["problem"], r["n_unknown"]) for r in problems) == [
        (1, "unknown_ids", 3), (2, "invalid_ids", None), (3, "invalid_ids", None), (4, "invalid_ids", None)]


def test_audit_of_brushes_words_and_empty_sessions(spark):
    grid = _grid(spark, 5)
    acts = _actions(spark, [
        (1, 1, " Paint", 0, 0, 3, None, None, None),
        (1, 2, "zoom", None, None, None, None, None, None),
        (1, 3, "erase", 0, 0, 15, None, None, None),
        (2, 1, "paint", None, 0, 3, None, None, None),
        (2, 2, "clear", None, None, None, None, None, None),
    ])
    problems = selection.selection_audit(acts, grid, selection.selection_edits(acts, grid)).collect()
    assert sorted((r["session_id"], r["seq"], r["problem"]) for r in problems) == [
        (1, 2, "unknown_action"), (1, 3, "bad_brush"), (2, 1, "bad_brush"), (2, 2, "empty_selection")]


def test_conflicts_shuffle_readings_once(tiny):
    found = ingest.duplicate_conflicts(ingest.ingest(tiny).scan)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {tuple(r)[3:] for r in found.collect()}
    assert got == {(2, 1, 2, True, 1, 1, 0.2), (2, 2, 2, True, 1, 3, 0.4)}
