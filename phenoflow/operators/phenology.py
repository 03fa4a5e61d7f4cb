"""Cluster labels on the map and each cluster's phenology.

Every metric but a cluster's size comes from its mean curve: the daily mean
of its members' smoothed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoflow.functions.scalars import UNSELECTED, status_label as status_text
from phenoflow.operators.grid import fill_raster

# Peak means are compared after rounding, so sums taken in another order tie.
PEAK_DECIMALS = 9
# Margin added around the bands' extremes for plotting.
BAND_MARGIN = 0.05


def status_label(season_locations: DataFrame, labels: DataFrame, runs: DataFrame) -> DataFrame:
    """Every location of each run's season with its label, -2 'Unselected' if none.

    `season_locations` has (season, location_no, location_id, grid_row,
    grid_col); `labels` has (run_id, location_no, cluster_id).
    """
    located = runs.select("run_id", "season").join(season_locations, "season")
    cid = F.coalesce(F.col("cluster_id"), F.lit(UNSELECTED)).cast("int")
    return located.join(labels.select("run_id", "location_no", "cluster_id"),
                        ["run_id", "location_no"], "left").select(
        "run_id", "location_no", "location_id", cid.alias("cluster_id"),
        status_text(cid).alias("status"), "grid_row", "grid_col")


def attach_labels(smoothed: DataFrame, statuses: DataFrame) -> DataFrame:
    """Smoothed rows of runs with labels: run_id, location_no, location_id, grid_row, grid_col and what else they hold.

    A row may be a day or a whole series; whole series are cheaper, as each is looked
    up once.  All but a run's selected locations are unselected, so only those are
    sent to the tasks, and the smoothed rows stay where they are.
    """
    given = ["run_id", "location_no", "location_id", "grid_row", "grid_col"]
    selected = statuses.where(F.col("cluster_id") != UNSELECTED).select("run_id", "location_no", "cluster_id", "status")
    return smoothed.join(F.broadcast(selected), ["run_id", "location_no"], "left").select(
        "run_id", "location_no", "location_id", *[c for c in smoothed.columns if c not in given],
        F.coalesce(F.col("cluster_id"), F.lit(UNSELECTED)).cast("int").alias("cluster_id"),
        F.coalesce(F.col("status"), F.lit("Unselected")).alias("status"),
        "grid_row", "grid_col")


def filter_clustered(labelled: DataFrame) -> DataFrame:
    """Daily rows of locations in a cluster; noise and unselected rows dropped."""
    return labelled.where(F.col("cluster_id") >= 0)


def cluster_order(statuses: DataFrame) -> DataFrame:
    """Cluster statuses of each run in integer order (Cluster 2 before Cluster 10)."""
    clusters = statuses.where(F.col("cluster_id") >= 0).select("run_id", "cluster_id", "status").distinct()
    order = Window.partitionBy("run_id").orderBy("cluster_id")
    return clusters.withColumn("position", (F.row_number().over(order) - 1).cast("int"))


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per run, cluster and day: mean and sample std of members' smoothed values."""
    v = F.col("value_smooth").cast("double")
    return clustered.groupBy("run_id", "status", "cluster_id", "obs_date").agg(
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.count(v).alias("n_members"),
    )


def _peaks(profile: DataFrame) -> DataFrame:
    m = F.col("mean")
    rounded = F.round(m, PEAK_DECIMALS)
    return profile.where(m.isNotNull()).groupBy("run_id", "status", "cluster_id").agg(
        F.max(m).alias("peak_value"),
        F.min_by(F.col("obs_date"), F.struct((-rounded).alias("r"), F.col("obs_date"))).alias("peak_date"),
        F.min(m).alias("min_value"),
        F.avg(m).alias("mean_value"),
        F.avg("std").alias("mean_std"),
    )


def peak_date(profile: DataFrame) -> DataFrame:
    """Each cluster's highest daily mean and its earliest date."""
    return _peaks(profile).select("run_id", "status", "cluster_id", "peak_date", "peak_value")


def phenology_metrics(profile: DataFrame, clustered: DataFrame) -> DataFrame:
    """Per cluster: size, peak value and date, minimum, amplitude, mean level, mean spread."""
    sizes = clustered.select("run_id", "cluster_id", "location_no").distinct().groupBy(
        "run_id", "cluster_id").agg(F.count(F.lit(1)).alias("n_locations"))
    return _peaks(profile).join(sizes, ["run_id", "cluster_id"]).select(
        "run_id", "status", "cluster_id", "n_locations", "peak_value", "peak_date", "min_value",
        (F.col("peak_value") - F.col("min_value")).alias("amplitude"), "mean_value", "mean_std")


def profile_bands(profile: DataFrame) -> DataFrame:
    """mean ± std per cluster and day, with plot limits shared by the run."""
    run = Window.partitionBy("run_id")
    lower = F.col("mean") - F.col("std")
    upper = F.col("mean") + F.col("std")
    return profile.select("run_id", "status", "obs_date", "mean", lower.alias("lower"),
                          upper.alias("upper")).select(
        "*",
        (F.min("lower").over(run) - F.lit(BAND_MARGIN)).alias("y_min"),
        (F.max("upper").over(run) + F.lit(BAND_MARGIN)).alias("y_max"),
    )


def cluster_raster(statuses: DataFrame, runs: DataFrame, grid_rows: int, grid_cols: int) -> DataFrame:
    """Per run, every grid cell: 0 empty, 1 unselected, 2 noise, 3 + cluster position.

    A cell shows the location with the highest location_no in it.
    """
    positions = cluster_order(statuses).select("run_id", "cluster_id", "position")
    top = statuses.groupBy("run_id", "grid_row", "grid_col").agg(
        F.max_by("cluster_id", "location_no").alias("cluster_id"))
    coded = top.join(positions, ["run_id", "cluster_id"], "left").select(
        "run_id", "grid_row", "grid_col",
        F.when(F.col("cluster_id") == UNSELECTED, F.lit(1))
        .when(F.col("cluster_id") == -1, F.lit(2))
        .otherwise(F.lit(3) + F.col("position")).alias("code"))
    cells = runs.select(
        "run_id", F.explode(F.sequence(F.lit(0), F.lit(grid_rows - 1))).alias("grid_row")
    ).select("run_id", "grid_row", F.explode(F.sequence(F.lit(0), F.lit(grid_cols - 1))).alias("grid_col"))
    if grid_rows <= 0 or grid_cols <= 0:
        cells = cells.where(F.lit(False))
    return cells.join(coded, ["run_id", "grid_row", "grid_col"], "left").select(
        "run_id", "grid_row", "grid_col", F.coalesce(F.col("code"), F.lit(0)).cast("int").alias("code"))


def label_agreement(labels: DataFrame, run_pairs: DataFrame) -> DataFrame:
    """Rand index of two runs' partitions over the locations both labelled.

    Counts pairs from cluster sizes instead of listing location pairs:
    together-in-both is the sum of C(n_ij, 2) over the two runs' contingency
    cells, and n_agree = n_pairs - together_1 - together_2 + 2 * together_both.
    Noise is never together with anything, so it counts as singletons.
    """
    l1 = labels.select(F.col("run_id").alias("run_1"), "location_no", F.col("cluster_id").alias("c1"))
    l2 = labels.select(F.col("run_id").alias("run_2"), "location_no", F.col("cluster_id").alias("c2"))
    common = run_pairs.join(l1, "run_1").join(l2, ["run_2", "location_no"])

    def pairs(n):
        return n * (n - 1) / 2

    def together(*cols):
        in_clusters = F.lit(True)
        for c in cols:
            in_clusters = in_clusters & (F.col(c) >= 0)
        return common.where(in_clusters).groupBy("run_1", "run_2", *cols).agg(F.count(F.lit(1)).alias("_n")).groupBy(
            "run_1", "run_2").agg(F.sum(pairs(F.col("_n"))).alias("_t"))

    sizes = common.groupBy("run_1", "run_2").agg(F.count(F.lit(1)).alias("n_common"))
    t1 = together("c1").withColumnRenamed("_t", "_t1")
    t2 = together("c2").withColumnRenamed("_t", "_t2")
    t12 = together("c1", "c2").withColumnRenamed("_t", "_t12")
    out = run_pairs.join(sizes, ["run_1", "run_2"], "left")
    for t in (t1, t2, t12):
        out = out.join(t, ["run_1", "run_2"], "left")
    n_common = F.coalesce(F.col("n_common"), F.lit(0)).cast("long")
    n_pairs = (n_common * (n_common - 1) / 2).cast("long")
    z = F.lit(0.0)
    n_agree = (n_pairs - F.coalesce(F.col("_t1"), z) - F.coalesce(F.col("_t2"), z)
               + 2 * F.coalesce(F.col("_t12"), z)).cast("long")
    return out.select(
        "run_1", "run_2", n_common.alias("n_common"), n_pairs.alias("n_pairs"),
        n_agree.alias("n_agree"),
        F.when(n_pairs > 0, n_agree / n_pairs).alias("rand_index"))


__all__ = [
    "status_label", "attach_labels", "filter_clustered", "cluster_order", "cluster_profile",
    "peak_date", "phenology_metrics", "profile_bands", "cluster_raster", "label_agreement",
    "fill_raster",
]
