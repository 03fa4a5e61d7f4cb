"""Daily series operators on small rows built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from phenoflow.functions import savgol
from phenoflow.operators import distance, series

D0 = dt.date(2023, 1, 1)
SCHEMA = "season string, location_no long, location_id string, grid_row int, grid_col int, obs_date date, value double"


def _obs(spark, rows):
    return spark.createDataFrame(
        [("2023", loc, f"LOC_{loc:04d}", 0, loc, D0 + dt.timedelta(days=d), v) for loc, d, v in rows], SCHEMA)


def test_interpolation_examples(spark):
    obs = _obs(spark, [(0, 0, 0.2), (0, 4, 0.6), (0, 6, 0.3),
                       (1, 0, None), (1, 1, 0.2), (1, 2, None), (1, 3, 0.4), (1, 4, None),
                       (2, 0, None), (2, 3, None)])
    out = series.interpolate_linear(obs).orderBy("location_no", "obs_date").collect()
    got = {}
    for r in out:
        got.setdefault(r["location_no"], []).append(r["value"])
    assert np.allclose(got[0], [0.2, 0.3, 0.4, 0.5, 0.6, 0.45, 0.3])
    assert got[1][0] is None and np.allclose(got[1][1:], [0.2, 0.3, 0.4, 0.4])
    assert got[2] == [None] * 4
    days = series.resample_daily(obs).where("location_no = 1").orderBy("obs_date").collect()
    assert [r["reading"] for r in days] == [None, 0.2, None, 0.4, None]


def test_smoothing_matches_numpy_and_passes_short_series(spark):
    rng = np.random.default_rng(1)
    vals = rng.normal(size=60)
    rows = [(0, d, float(v)) for d, v in enumerate(vals)] + [(1, d, float(v)) for d, v in enumerate(vals[:4])]
    out = series.savgol_smooth(_obs(spark, rows), 5, 2).orderBy("location_no", "obs_date").collect()
    long = np.array([r["value_smooth"] for r in out if r["location_no"] == 0])
    assert np.allclose(long, savgol.smooth_window(vals, 5, 2).astype(np.float32), atol=1e-6)
    short = [r["value_smooth"] for r in out if r["location_no"] == 1]
    assert np.allclose(short, vals[:4].astype(np.float32))
    with pytest.raises(ValueError):
        series.savgol_smooth(_obs(spark, rows), 6, 2)


def test_same_result_with_any_partitioning(spark):
    rng = np.random.default_rng(2)
    rows = [(loc, d, float(rng.normal())) for loc in range(12) for d in range(0, 90, 3)]
    obs = _obs(spark, rows)
    a = series.savgol_smooth(obs, 7, 2).orderBy("location_no", "obs_date").collect()
    b = series.savgol_smooth(obs.repartition(5), 7, 2).orderBy("location_no", "obs_date").collect()
    assert a == b


def test_edge_fill_example(spark):
    rows = spark.createDataFrame([
        (1, 0, [1.0, 2.0, 3.0, None]), (1, 1, [None, 7.0, 8.0, 9.0]), (1, 2, [None, 4.0, None, None]),
    ], "k int, location_no long, series array<float>")
    out = {r["location_no"]: r["series"] for r in distance.edge_fill(rows).collect()}
    assert out == {0: [1, 2, 3, 3], 1: [7, 7, 8, 9], 2: [4, 4, 4, 4]}


def test_align_series_calendar_union(spark):
    rows = spark.createDataFrame([
        (1, 0, "LOC_0000", D0 + dt.timedelta(days=d), float(v)) for d, v in [(0, 1), (1, 2), (2, 3)]
    ] + [
        (1, 1, "LOC_0001", D0 + dt.timedelta(days=d), float(v)) for d, v in [(1, 7), (2, 8), (3, 9)]
    ] + [(1, 2, "LOC_0002", D0, None)],
        "k int, location_no long, location_id string, obs_date date, value_smooth float")
    out = {r["location_no"]: (r["n_dates"], r["series"]) for r in distance.align_series(rows, ["k"]).collect()}
    assert out == {0: (4, [1, 2, 3, None]), 1: (4, [None, 7, 8, 9])}


def test_series_are_filled_and_smoothed_as_one_row_each(spark):
    obs = _obs(spark, [(0, 0, None), (0, 2, 0.2), (0, 6, 0.6), (0, 9, None), (1, 3, None), (1, 5, None), (2, 1, 0.7)])
    curves = series.smoothed_series(obs, 5, 2, carry=["location_id"])
    plan = curves._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan and "Generate" not in plan
    daily = {}
    for r in series.interpolate_linear(obs).orderBy("location_no", "obs_date").collect():
        daily.setdefault(r["location_no"], []).append(r["value"])
    found = {r["location_no"]: r for r in curves.collect()}
    assert {i: r["values"] for i, r in found.items()} == daily
    assert found[0]["first_date"] == D0 and found[1]["smooth"] == [None] * 3


def test_summary_and_peaks_of_a_season(spark):
    obs = _obs(spark, [(0, 0, 0.1), (0, 1, 0.5), (0, 2, 0.5), (1, 1, None), (1, 2, 0.25), (1, 4, 0.25), (2, 8, None)]).withColumn(
        "lat", F.lit(0.0)).withColumn("lon", F.lit(0.0))
    curves = series.season_curves(obs, "2023")  # too short to smooth, so values stay as they are
    day = lambda i: D0 + dt.timedelta(days=i)
    assert [tuple(r) for r in series.smoothed_summary(curves, "2023").collect()] == [("2023", 3, 6, 8, 6, day(0), day(8))]
    none = series.smoothed_summary(series.season_curves(obs, "1999"), "1999").collect()
    assert [tuple(r) for r in none] == [("1999", 0, 0, 0, 0, None, None)]
    peaks = {r["location_no"]: (r["peak_value"], r["peak_date"], r["min_value"], r["n_days"]) for r in series.location_peaks(curves).collect()}
    assert peaks == {0: (0.5, day(1), pytest.approx(0.1), 3), 1: (0.25, day(2), 0.25, 4)}
