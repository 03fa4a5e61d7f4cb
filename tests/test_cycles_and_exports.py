"""Crop cycles, CSV exports and one-call clustering on small rows built here."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from phenoflow.operators.cycles import find_cycles, growing_cycles
from phenoflow.plans.clustering import cluster_smoothed
from phenoflow.sources.csv_exports import CsvExports

D0 = dt.date(2023, 1, 1)


def _plain_cycles(v, fall=0.2):
    """Every day checked by itself against the definition of a peak."""
    peaks = []
    for i, x in enumerate(v):
        left = next((j for j in range(i - 1, -1, -1) if v[j] >= x), -1)
        right = next((j for j in range(i + 1, len(v)) if v[j] > x), len(v))
        if all(x - min([x, *side]) >= fall for side in (v[left + 1:i], v[i + 1:right])):
            peaks.append(i)
    out = []
    for k, p in enumerate(peaks):
        a = peaks[k - 1] if k else 0
        b = peaks[k + 1] if k + 1 < len(peaks) else len(v) - 1
        start = max(range(a, p + 1), key=lambda i: (-v[i], i))
        end = min(range(p, b + 1), key=lambda i: (v[i], i))
        out.append({"start": start, "peak": p, "end": end})
    return out


def test_cycles_match_the_definition():
    example = [0.1, 0.6, 0.3, 0.45, 0.1, 0.6, 0.2]
    assert find_cycles(np.array(example)) == [{"start": 0, "peak": 1, "end": 4}, {"start": 4, "peak": 5, "end": 6}]
    rng = np.random.default_rng(5)
    for _ in range(300):
        v = (rng.integers(0, 8, rng.integers(1, 25)) / 8).tolist()
        assert find_cycles(np.array(v)) == _plain_cycles(v)
    assert find_cycles(np.array([])) == [] and find_cycles(np.array([np.nan, np.nan])) == []
    assert find_cycles(np.array([np.nan, *example]))[0] == {"start": 1, "peak": 2, "end": 5}


def test_cycles_of_a_season(spark):
    # shorter than the window, so the curve is not smoothed
    rows = [("2023", 1, "LOC_0001", D0 + dt.timedelta(days=i), v) for i, v in enumerate([0.1, 0.6, 0.3, 0.45, 0.1, 0.6, 0.2])]
    obs = spark.createDataFrame(rows, "season string, location_no long, location_id string, obs_date date, value double")
    got = growing_cycles(obs).orderBy("cycle").collect()
    days = [[(r[c] - D0).days for c in ("start_date", "peak_date", "end_date")] for r in got]
    assert [r["cycle"] for r in got] == [1, 2] and days == [[0, 1, 4], [4, 5, 6]]


def test_csv_exports_by_header_name(spark, tmp_path):
    # Exports made up for the test: other column orders, an extra column, empty, NaN and broken fields.
    files = {
        1: "lat_y,lon_x,tanggal,NDVI,cloud_pct\n1.5,2.5,2023-01-01,0.5,10\n1.5,2.5,2023-01-02,,\n1.5,2.5,2023-01-03,high,1\n",
        2: 'note,NDVI,tanggal,lon_x,lat_y\r\n"a, b",NaN,2023-01-04 10:30:00.25,2.5,1.5\r\n\r\nx,0.25,someday,2.5,1.5\r\n',
        3: "1.5,2.5,2023-01-05,0.5,10\n",
    }
    for number, text in files.items():
        folder = tmp_path / f"file_id={number}"
        folder.mkdir()
        (folder / "part.csv").write_text(text)
    tables = CsvExports(spark, str(tmp_path), str(tmp_path))
    got = [tuple(r) for r in tables.readings().orderBy("obs_time").select(
        "file_id", "lat", "lon", F.col("obs_time").cast("string"), F.col("ndvi").cast("string"), "cloud_pct").collect()]
    assert got == [
        (1, 1.5, 2.5, "2023-01-01 00:00:00", "0.5", 10.0), (1, 1.5, 2.5, "2023-01-02 00:00:00", None, None),
        (2, 1.5, 2.5, "2023-01-04 10:30:00.25", "NaN", None)]
    left_out = {(r["file_id"], *r["broken"]) for r in tables.unreadable().collect()}
    assert left_out == {(1, "NDVI"), (2, "tanggal"), (3, "header")}
    lines = [r["ndvi"] for r in tables.readings().where("file_id = 1").orderBy("line_no").collect()]
    assert lines == [0.5, None]
    assert "FileScan text" not in tables.readings()._jdf.queryExecution().executedPlan().toString()  # parsed once, for all steps


def test_one_call_clusters_any_smoothed_rows(spark):
    curve = lambda level, shift: [level + np.sin((d + shift) / 4) for d in range(20)]
    groups = [curve(0, i / 50) for i in range(5)] + [curve(9, i / 50) for i in range(5)]
    rows = [(n, f"LOC_{n:04d}", D0 + dt.timedelta(days=d), float(v)) for n, c in enumerate(groups) for d, v in enumerate(c)]
    smoothed = spark.createDataFrame(rows, "location_no long, location_id string, obs_date date, value_smooth float")
    labels = [r["cluster_id"] for r in cluster_smoothed(smoothed, epsilon=0.5).orderBy("location_no").collect()]
    assert labels == [0] * 5 + [1] * 5
