"""Clusters any smoothed series in one call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoflow.operators import density, distance
from phenoflow.operators.requests import DEFAULT_EPSILON, DEFAULT_MIN_CLUSTER_SIZE, DEFAULT_MIN_SAMPLES
from phenoflow.plans.storage import materialize


def cluster_distances(distances: DataFrame, series: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Labels of each run's series from known distances: (run_id, location_no, location_id, cluster_id).

    `keys` tell which distances and series a run uses; runs may share them.
    """
    sizes = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_series"))
    cores = density.core_distances(distances, sizes, runs, keys)
    reach = density.mutual_reachability(distances, cores, runs, keys)
    tree = materialize(density.spanning_tree(reach, materialize=materialize))
    members = runs.select("run_id", *keys).join(series, keys).select("run_id", "location_no", "location_id")
    return density.hdbscan_labels(tree, members, runs)


def cluster_rows(smoothed: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Align, fill, measure and cluster the daily rows of each run's series."""
    filled = materialize(distance.edge_fill(distance.align_series(materialize(smoothed), keys)))
    distances = materialize(distance.dtw_distances(filled, keys))
    return cluster_distances(distances, filled, runs, keys)


def cluster_smoothed(smoothed: DataFrame, min_cluster_size: int = DEFAULT_MIN_CLUSTER_SIZE,
                     min_samples: int = DEFAULT_MIN_SAMPLES, epsilon: float = DEFAULT_EPSILON) -> DataFrame:
    """Cluster one table of smoothed rows (location_no, location_id, obs_date, value_smooth).

    Returns (location_no, location_id, cluster_id), with -1 for noise.
    """
    run = smoothed.sparkSession.range(1).select(
        F.col("id").alias("run_id"), F.lit(0).alias("_set"), F.lit(min_cluster_size).alias("min_cluster_size"),
        F.lit(min_samples).alias("min_samples"), F.lit(float(epsilon)).alias("epsilon"))
    return cluster_rows(smoothed.withColumn("_set", F.lit(0)), run, ["_set"]).drop("run_id")
