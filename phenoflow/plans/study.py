"""One data set's pipeline, from raw exports to cluster reports, as lazy DataFrames.

`Study` builds each stage once, on demand, so queries that need the same
stage share one lineage.  Distances, the costliest stage, are materialized
(checkpointed) before the clustering rounds read them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoflow.functions.scalars import status_label as status_text
from phenoflow.operators import classification, density, distance, grid, phenology, selection, series
from phenoflow.operators.ingest import Ingest, ingest
from phenoflow.operators.requests import (
    DISTANCE_KEY, EPSILON_RANGE, MIN_CLUSTER_SIZE_RANGE, MIN_SAMPLES_RANGE, valid_runs, validate_run_requests,
)
from phenoflow.plans.clustering import cluster_rows
from phenoflow.plans.storage import keep_table, materialize
from phenoflow.sources.tables import Tables

SERIES_CARRY = ["location_id", "lat", "lon", "grid_row", "grid_col"]


class Study:
    """The whole analysis of one data set rooted at `root` (`<root>/<table>.parquet`)."""

    def __init__(self, spark: SparkSession, root: str, tables: Tables | None = None):
        self.spark = spark
        self.tables = tables or Tables(spark, root)

    def of_runs(self, run_ids: list[int]) -> Study:
        """The same study for some of its valid runs; nothing is measured for the others.

        What the study has measured already is taken along.
        """
        part = Study(self.spark, self.tables.root, self.tables)
        for stage in ("ingest", "observations", "grid_shape", "actions", "selectable", "selection", "requests"):
            part.__dict__[stage] = getattr(self, stage)
        part.__dict__["runs"] = materialize(self.runs.filter(F.col("run_id").isin(run_ids)))
        for stage in ("key_rows", "aligned", "filled", "key_distances"):
            if stage in self.__dict__:
                part.__dict__[stage] = getattr(self, stage).join(part.distance_keys.select(*DISTANCE_KEY), DISTANCE_KEY, "left_semi")
        return part

    # ---- ingest -------------------------------------------------------
    @cached_property
    def ingest(self) -> Ingest:
        return ingest(self.tables)

    @cached_property
    def observations(self) -> DataFrame:
        """Clean observations, materialized once: every later stage reads them."""
        return keep_table(self.ingest.observations, "observations")

    @cached_property
    def grid_shape(self) -> tuple[int, int]:
        row = self.ingest.shape().first()
        return int(row["grid_rows"]), int(row["grid_cols"])

    # ---- selection ----------------------------------------------------
    @cached_property
    def actions(self) -> DataFrame:
        return self.tables.actions()

    @cached_property
    def selectable(self) -> DataFrame:
        return materialize(selection.selectable_locations(self.observations))

    @cached_property
    def selection(self) -> DataFrame:
        return materialize(selection.selection_edits(self.actions, self.selectable))

    def session_season(self, session_id: int) -> str | None:
        row = selection.session_seasons(self.actions).where(
            F.col("session_id") == F.lit(session_id)).select("season").first()
        return row["season"] if row else None

    def default_session(self) -> int | None:
        """The session with the most selected locations (lowest id on ties)."""
        row = self.selection.groupBy("session_id").count().orderBy(
            F.col("count").desc(), "session_id").first()
        return int(row["session_id"]) if row else None

    def selected_rows(self, session_id: int, window: int = 31, order: int = 2) -> DataFrame:
        """Smoothed daily rows of one session's selected locations (filter_selected)."""
        season = self.session_season(session_id)
        if season is None:
            return series.smooth_season(self.observations.where(F.lit(False)), "", window, order)
        chosen = self.selection.where(F.col("session_id") == F.lit(session_id)).select("location_no")
        obs = self.observations.where(F.col("season") == F.lit(season)).join(chosen, "location_no", "left_semi")
        return series.smooth_season(obs, season, window, order)

    # ---- requests -----------------------------------------------------
    @cached_property
    def requests(self) -> DataFrame:
        return validate_run_requests(self.tables.runs(), self.actions)

    @cached_property
    def runs(self) -> DataFrame:
        return materialize(valid_runs(self.tables.runs(), self.actions))

    @cached_property
    def parameter_pairs(self) -> list[tuple[int, int]]:
        return [(r[0], r[1]) for r in self.runs.select("window_size", "poly_order").distinct().collect()]

    @cached_property
    def distance_keys(self) -> DataFrame:
        return self.runs.select(*DISTANCE_KEY, "season").distinct()

    @cached_property
    def key_rows(self) -> DataFrame:
        """Smoothed rows of each distance key's selected locations, smoothed with its window and order."""
        return materialize(self.selected_series(self.distance_keys))

    def selected_series(self, keys: DataFrame) -> DataFrame:
        """Smoothed rows of the selection behind each of `keys`, in the season that the key names."""
        chosen = self.selection.select("session_id", "location_no").join(keys, "session_id")
        obs = self.observations.join(chosen, ["season", "location_no"])
        return series.smooth_observations(
            obs, "window_size", "poly_order", keys=[*DISTANCE_KEY, "season", "location_no"], carry=SERIES_CARRY)

    @cached_property
    def aligned(self) -> DataFrame:
        return materialize(distance.align_series(self.key_rows, DISTANCE_KEY))

    @cached_property
    def filled(self) -> DataFrame:
        return materialize(distance.edge_fill(self.aligned))

    @cached_property
    def key_sizes(self) -> DataFrame:
        return self.filled.groupBy(*DISTANCE_KEY).agg(F.count(F.lit(1)).alias("n_series"))

    @cached_property
    def key_distances(self) -> DataFrame:
        """DTW distances per distance key, computed once and materialized."""
        return materialize(distance.dtw_distances(self.filled, DISTANCE_KEY))

    def per_run(self, df: DataFrame) -> DataFrame:
        """Attach run_id to key-level rows: one copy per run sharing the key."""
        return self.runs.select("run_id", *DISTANCE_KEY).join(df, DISTANCE_KEY)

    # ---- density ------------------------------------------------------
    @cached_property
    def cores(self) -> DataFrame:
        return density.core_distances(self.key_distances, self.key_sizes, self.runs, DISTANCE_KEY)

    @cached_property
    def reachability(self) -> DataFrame:
        return density.mutual_reachability(self.key_distances, self.cores, self.runs, DISTANCE_KEY)

    @cached_property
    def tree(self) -> DataFrame:
        return materialize(density.spanning_tree(self.reachability, materialize=materialize))

    @cached_property
    def run_series(self) -> DataFrame:
        return self.per_run(self.filled).select("run_id", "location_no", "location_id", "n_dates", "series")

    @cached_property
    def labels(self) -> DataFrame:
        return materialize(density.hdbscan_labels(
            self.tree, self.run_series.select("run_id", "location_no", "location_id"), self.runs))

    @cached_property
    def cluster_runs(self) -> DataFrame:
        """One row per series of every valid run, with its label and status (cluster_run)."""
        return self.labels.select("run_id", "location_no", "location_id", "cluster_id",
                                  status_text(F.col("cluster_id")).alias("status"))

    # ---- reporting ----------------------------------------------------
    @cached_property
    def statuses(self) -> DataFrame:
        return phenology.status_label(self.selectable, self.labels, self.runs)

    @cached_property
    def clustered(self) -> DataFrame:
        """Daily smoothed rows of clustered locations, per run (filter_clustered)."""
        rows = self.per_run(self.key_rows.drop("season")).select(
            "run_id", "location_no", "obs_date", "value_smooth")
        members = self.labels.where(F.col("cluster_id") >= 0)
        joined = rows.join(members, ["run_id", "location_no"])
        cells = self.selectable.select("location_no", "grid_row", "grid_col").distinct()
        return joined.join(cells, "location_no").select(
            "run_id", "location_no", "location_id", "obs_date", "value_smooth", "cluster_id",
            status_text(F.col("cluster_id")).alias("status"), "grid_row", "grid_col")

    @cached_property
    def profile(self) -> DataFrame:
        return materialize(phenology.cluster_profile(self.clustered))

    def season_curves_per_run(self) -> DataFrame:
        """Every location of each run's season as one row, smoothed once for all runs with the same parameters."""
        runs = self.runs.select("run_id", "season", "window_size", "poly_order")
        curves = series.season_series(self.observations, runs, ["location_id", "grid_row", "grid_col"])
        return curves.join(F.broadcast(runs), ["season", "window_size", "poly_order"]).select(
            "run_id", "location_no", "location_id", "grid_row", "grid_col", "first_date", "smooth")

    def cluster_raster(self) -> DataFrame:
        rows, cols = self.grid_shape
        return phenology.cluster_raster(self.statuses, self.runs, rows, cols)

    def run_pairs(self) -> DataFrame:
        """Pairs of valid runs on the same session, to compare their partitions."""
        r1 = self.runs.select(F.col("run_id").alias("run_1"), "session_id")
        r2 = self.runs.select(F.col("run_id").alias("run_2"), "session_id")
        return r1.join(r2, "session_id").where(F.col("run_1") < F.col("run_2")).select("run_1", "run_2")

    def occupancy(self) -> DataFrame:
        _, cols = self.grid_shape
        return grid.occupancy_raster(self.observations, self.ingest.axes, cols)

    def season_transitions(self, seasons: tuple[str, str]) -> DataFrame:
        """Per run, how many selected locations hold each pair of labels in two seasons.

        Labels of a session's own season are those of its runs; the other
        season is clustered with the same parameters.  A location without a
        series in a season has the label -2 there.
        """
        moved = self.runs.select("run_id", "session_id").join(self.selection.select("session_id", "location_no"), "session_id")
        names = [f"cluster_{season}" for season in seasons]
        own = self.labels.join(self.runs.select("run_id", "season"), "run_id")
        for season, name in zip(seasons, names):
            runs = self.runs.where(~F.col("season").eqNullSafe(F.lit(season))).withColumn("season", F.lit(season))
            rows = self.selected_series(runs.select(*DISTANCE_KEY, "season").distinct())
            held = own.where(F.col("season") == season).select("run_id", "location_no", "cluster_id").unionByName(
                cluster_rows(rows, runs, DISTANCE_KEY).select("run_id", "location_no", "cluster_id"))
            moved = moved.join(held.withColumnRenamed("cluster_id", name), ["run_id", "location_no"], "left").fillna(-2, [name])
        return moved.groupBy("run_id", *names).agg(F.count(F.lit(1)).alias("n_locations"))

    def density_sweep(self) -> DataFrame:
        """Clusters and noise of every stored selection under each setting that requests may choose.

        A selection's distances are measured once and give one spanning tree for
        each `min_samples`, which answers all cluster sizes and epsilons.
        """
        sizes = list(range(MIN_CLUSTER_SIZE_RANGE[0], MIN_CLUSTER_SIZE_RANGE[1] + 1))
        epsilons = [k / 100 for k in range(round(100 * EPSILON_RANGE[1]) + 1)]
        keys = self.distance_keys.select(*DISTANCE_KEY).distinct()
        number = F.row_number().over(Window.orderBy(*DISTANCE_KEY))  # one row for each selection that was asked for
        trees = materialize(keys.withColumn("_key", number).withColumn(
            "min_samples", F.explode(F.sequence(*map(F.lit, MIN_SAMPLES_RANGE)))).withColumn(
            "run_id", (F.col("_key") * 100 + F.col("min_samples")).cast("long")).drop("_key"))
        cores = density.core_distances(self.key_distances, self.key_sizes, trees, DISTANCE_KEY)
        reach = density.mutual_reachability(self.key_distances, cores, trees, DISTANCE_KEY)
        tree = materialize(density.spanning_tree(reach, materialize=materialize))
        counts = density.sweep_settings(tree, sizes, epsilons)
        settings = trees.withColumn("min_cluster_size", F.explode(F.array(*map(F.lit, sizes)))).withColumn(
            "epsilon", F.explode(F.array(*map(F.lit, epsilons))))
        n_series = F.coalesce(F.col("n_series"), F.lit(0)).cast("long")
        return settings.join(counts, ["run_id", "min_cluster_size", "epsilon"], "left").join(self.key_sizes, DISTANCE_KEY, "left").select(
            *DISTANCE_KEY, "min_cluster_size", "min_samples", "epsilon", n_series.alias("n_series"),
            F.coalesce("n_clusters", F.lit(0)).cast("long").alias("n_clusters"), F.coalesce("n_noise", n_series).alias("n_noise"))

    def classify_season(self) -> DataFrame:
        """Every location of each run's season with the cluster whose mean curve is nearest to its own."""
        keys = ["season", "window_size", "poly_order"]
        curves = materialize(classification.cluster_curves(self.profile).join(self.runs.select("run_id", *keys), "run_id"))
        curve = F.filter("smooth", lambda v: v.isNotNull()).cast("array<double>")
        smooth = materialize(series.season_series(self.observations, curves).select(
            *keys, "location_no", curve.alias("curve")).filter(F.size("curve") > 0))
        nearest = classification.classify_series(smooth, curves, keys)
        own = self.statuses.select("run_id", "location_no", "location_id", "grid_row", "grid_col", F.col("cluster_id").alias("run_label"))
        return nearest.join(own, ["run_id", "location_no"]).select(
            "run_id", "location_no", "location_id", "grid_row", "grid_col", "run_label", "cluster_id", "distance")
