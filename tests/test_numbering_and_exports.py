"""Global numbering, strict id lists, and jobs over runs of different lengths."""

import os

import pytest
from pyspark.sql import functions as F

from phenoflow.operators.ordinal import global_ordinal
from phenoflow.operators.selection import id_list_actions
from phenoflow.plans import queries


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbers_follow_the_global_order(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        n = 100_000
        points = spark.range(n).select(
            (F.lit(-1.0) + F.floor(F.col("id") / 400) * 0.00018).alias("lat"), (10 + F.col("id") % 400 * 0.00021).alias("lon"), F.col("id").alias("expected"))
        numbered = global_ordinal(points.orderBy(F.xxhash64("expected")), ["lat", "lon"], "no")
        assert numbered.columns == ["lat", "lon", "expected", "no"]
        assert numbered.filter("no = expected").count() == n == numbered.select("no").distinct().count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_only_json_arrays_are_valid_id_lists(spark):
    # payloads made up for the test
    cases = {
        '["LOC_0001"]': True, ' ["LOC_0001", "LOC_0002"] ': True, '["a]b"]': True, "['LOC_0001']": False,
        '["LOC_0001"] x]': False, '["LOC_0001"] ["LOC_0002"]': False, '["LOC_0001"': False, "[]": False, "": False,
    }
    rows = [(1, i, "2023", "ids", text) for i, text in enumerate(cases)]
    actions = spark.createDataFrame(rows, "session_id long, seq int, season string, action string, payload string")
    for name, kind in [("grid_row", "int"), ("grid_col", "int"), ("radius", "int"), ("sample_size", "int"), ("sample_seed", "long"), ("acted_at", "timestamp_ntz")]:
        actions = actions.withColumn(name, F.lit(None).cast(kind))
    assert {r["seq"]: r["valid"] for r in id_list_actions(actions).collect()} == dict(enumerate(cases.values()))


def test_every_valid_run_has_a_workload_and_an_export(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    runs = queries.study(spark, folder).runs
    workload = queries.dtw_workload(spark, folder).collect()
    assert sorted(r["run_id"] for r in workload) == sorted(r["run_id"] for r in runs.collect())
    series = {(r["run_id"], r["location_no"]): list(r["series"]) for r in queries.study(spark, folder).per_run(queries.study(spark, folder).aligned).collect()}
    for row in queries.wide_series_export(spark, folder).collect():
        values = series[row["run_id"], row["location_no"]]
        found = list(row)[3:]
        assert found[: len(values)] == values and not any(v is not None for v in found[len(values):])
