"""Jobs compared with their DuckDB statements on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from phenoflow.operators import grid, ingest
from phenoflow.operators.requests import validate_run_requests
from phenoflow.sources import readings
from phenoflow.sources.tables import Tables
from phenoflow.sql import reference_sql

TABLES = ["ndvi_readings", "scene_files", "selection_actions", "cluster_runs"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _jobs(spark, folder):
    t = Tables(spark, folder)
    ing = ingest.ingest(t)
    return {
        "load_observations": ing.observations,
        "location_ids": ing.locations.select("location_no", "location_id", "lat", "lon", "n_days",
                                             "first_date", "last_date"),
        "grid_index": ing.axes,
        "daily_coverage": grid.daily_coverage(ing.observations),
        "readings_validation": readings.readings_validation(t),
        "file_audit": readings.file_audit(t),
        "validate_run_requests": validate_run_requests(t.runs(), t.actions()),
    }


def test_jobs_match_sql(spark, folder, con):
    jobs = _jobs(spark, folder)
    for name, sql in reference_sql().items():
        df = jobs[name]
        want = con.execute(sql).fetchall()
        got = [tuple(r) for r in df.collect()]
        assert len(got) == len(want), name
        assert _rows(got) == _rows(want), name
