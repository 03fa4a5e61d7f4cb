"""Merging, streaming and incremental smoothing of export files, on readings made up for the tests."""

import datetime as dt
import random

import pytest

from phenoflow.operators import ingest
from phenoflow.operators.ingest import load_observations
from phenoflow.sources.published import PublishedTables
from phenoflow.sources.tables import FILES_SCHEMA, READINGS_SCHEMA, Tables

FILES = {1: ("2024", 1), 2: ("2023", 3), 3: ("2024", 2), 4: ("2023", 4)}  # season and day of arrival: 2023 comes late


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, root = random.Random(4), str(tmp_path_factory.mktemp("exports"))
    rows = []
    for file_id, (season, _) in FILES.items():
        places = [(-6.90 - 0.04 * i, 112.3 + 0.0002 * (i % 3)) for i in range(8)]
        if file_id == 4:  # only one band is touched, and it has a new place that shifts all numbers
            places = [places[7], (-7.19, 112.3)]
        for lat, lon in places:
            start = dt.datetime(2023, 12, 1) if season == "2023" else dt.datetime(2023, 12, 20)  # seasons overlap
            for k in range(12):
                value = rng.choice([rng.random(), rng.random(), None, float("nan")])
                rows.append((file_id, len(rows) + 1, lat, lon, start + dt.timedelta(days=5 * k, hours=rng.choice([0, 9])), value, None))
        rows += [(file_id, len(rows) + 1, None, 112.3, start, 0.5, None), rows[-3]]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(f"{root}/ndvi_readings.parquet")
    files = [(i, f"f{i}.csv", season, 1, None, None, dt.datetime(2024, 6, day)) for i, (season, day) in FILES.items()]
    spark.createDataFrame(files, FILES_SCHEMA).write.parquet(f"{root}/scene_files.parquet")
    return Tables(spark, root)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def fresh(tables):
    return _rows(load_observations(tables))


def test_only_published_parts_are_seen(spark, tmp_path):
    store, schema = PublishedTables(spark, str(tmp_path)), "x int, part string"
    assert store.read("t", schema).count() == 0 and store.parts("t") == {}
    first = store.write("t", spark.createDataFrame([(1, "a"), (2, "b")], schema))
    assert store.read("t", schema).count() == 0
    store.publish([("t", "a", first), ("t", "b", first), ("t", "empty", first)])
    second = store.write("t", spark.createDataFrame([(3, "a"), (4, "a")], schema))
    store.publish([("t", "a", second)])
    assert _rows(store.read("t", schema)) == ["Row(x=2, part='b')", "Row(x=3, part='a')", "Row(x=4, part='a')"]
    assert set(store.parts("t")) == {"a", "b", "empty"} and store.read("t", schema, ["empty"]).count() == 0
