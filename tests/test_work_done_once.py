"""Previews and clustering smooth no series that they don't need, and none twice."""

import datetime as dt

from pyspark.sql import functions as F

from phenoflow.operators import selection, series
from phenoflow.plans import queries
from phenoflow.plans.clustering import cluster_smoothed
from phenoflow.plans.study import Study
from phenoflow.sources.tables import ACTIONS_SCHEMA


def test_a_preview_smooths_only_the_curves_it_shows(spark, data_root, monkeypatch):
    smoothed, smooth = [], series.smooth_season
    monkeypatch.setattr(series, "smooth_season", lambda obs, *rest: smoothed.append(obs.select("location_no").distinct().count()) or smooth(obs, *rest))
    shown = queries.smoothing_preview(spark, f"{data_root}/sf0.001")
    assert shown.select("location_no").distinct().count() == 3 and smoothed == [3]


def test_clustering_computes_its_smoothed_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    day = F.date_add(F.lit(dt.date(2023, 1, 1)), (F.col("id") % 5).cast("int"))
    rows = spark.range(30).select(F.floor(F.col("id") / 5).alias("location_no"), day.alias("obs_date"), (F.col("id") % 7).cast("float").alias("value_smooth"))
    smoothed = rows.withColumn("location_id", F.concat(F.lit("LOC_"), "location_no"))
    labels = cluster_smoothed(smoothed.mapInPandas(count, smoothed.schema))
    assert labels.count() == 6 and read.value == 30


def test_only_the_draw_that_counts_is_made_and_on_all_cores(spark, monkeypatch):
    grid = spark.range(500).select(
        F.lit("2023").alias("season"), F.col("id").alias("location_no"), F.concat(F.lit("LOC_"), "id").alias("location_id"),
        F.lit(0).alias("grid_row"), F.col("id").cast("int").alias("grid_col"))
    log = [(1, seq, "2023", "random", None, None, None, 5, seq, None, None) for seq in (1, 2, 3)]
    actions, drawn, draw = spark.createDataFrame(log, ACTIONS_SCHEMA), [], selection.select_random
    last = {r["location_no"] for r in draw(actions, grid).filter("seq = 3").collect()}
    monkeypatch.setattr(selection, "select_random", lambda acts, *rest: drawn.append([r["seq"] for r in acts.collect()]) or draw(acts, *rest))
    assert {r["location_no"] for r in selection.selection_edits(actions, grid).collect()} == last and len(last) == 5
    assert drawn == [[3]]
    plan = draw(actions, grid)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan  # few locations are not put together in one task


def test_jobs_read_only_the_columns_of_the_observations_that_they_need(spark, data_root):
    plan = Study(spark, f"{data_root}/sf0.001").observations.groupBy("season").count()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<season:string>" in plan
