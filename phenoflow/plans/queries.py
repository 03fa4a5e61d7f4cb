"""Ready-made jobs over a data set folder: each takes (spark, root) and returns a DataFrame.

`root` holds the input tables as `<root>/<table>.parquet`.  Parameters that
the jobs need and the tables do not give take the defaults below: season
'2023' (and '2024' to compare with), smoothing window 31 and order 2, three
preview curves drawn with seed 42.  Jobs about one session use the session
with the largest final selection; jobs about runs cover every valid request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoflow.functions.scalars import (
    cluster_number, ids_json, location_id, megabytes_text, round_half_even, status_label, thousands,
)
from phenoflow.operators import cycles, distance, grid, ingest, phenology, selection, separation, series
from phenoflow.operators.requests import DISTANCE_KEY
from phenoflow.plans import jobs
from phenoflow.plans.storage import keep_table
from phenoflow.plans.study import Study
from phenoflow.sources import readings
from phenoflow.sources.published import PublishedTables

SEASON = "2023"
OTHER_SEASON = "2024"
WINDOW = 31
ORDER = 2
PREVIEW_SIZE = 3
PREVIEW_SEED = 42
NEAREST_K = 5

_studies: dict[tuple[int, str], Study] = {}


def study(spark: SparkSession, root: str) -> Study:
    """The Study of `root`, shared by the jobs of one session."""
    key = (id(spark), root)
    if key not in _studies:
        _studies[key] = Study(spark, root)
    return _studies[key]


def _curves(spark, root, season=SEASON):
    return series.season_curves(study(spark, root).observations, season, WINDOW, ORDER)


# ---- scan and ingest ------------------------------------------------------
def readings_scan(spark, root):
    return readings.readings_scan(study(spark, root).tables)


def readings_validation(spark, root):
    return readings.readings_validation(study(spark, root).tables)


def file_audit(spark, root):
    return readings.file_audit(study(spark, root).tables)


def dedupe_observations(spark, root):
    return study(spark, root).ingest.dedup


def duplicate_conflicts(spark, root):
    return ingest.duplicate_conflicts(study(spark, root).ingest.scan)


def location_ids(spark, root):
    return study(spark, root).ingest.locations.select(
        "location_no", "location_id", "lat", "lon", "n_days", "first_date", "last_date")


def grid_index(spark, root):
    return study(spark, root).ingest.axes


def load_observations(spark, root):
    return jobs.write_observations(study(spark, root), jobs.new_store(spark, "observations"))


def filter_season(spark, root):
    return ingest.filter_season(study(spark, root).observations, SEASON)


def sort_observations(spark, root):
    return ingest.sort_observations(study(spark, root).observations)


def location_catalog(spark, root):
    return grid.location_catalog(study(spark, root).observations)


def dataset_summary(spark, root):
    s = study(spark, root)
    return grid.dataset_summary(s.observations, s.ingest.shape())


def cell_collisions(spark, root):
    return grid.cell_collisions(study(spark, root).observations)


def occupancy_raster(spark, root):
    return study(spark, root).occupancy()


def daily_coverage(spark, root):
    return grid.daily_coverage(study(spark, root).observations)


# ---- series ---------------------------------------------------------------
def resample_daily(spark, root):
    return series.resample_daily(ingest.filter_season(study(spark, root).observations, SEASON))


def interpolate_linear(spark, root):
    return series.interpolate_linear(ingest.filter_season(study(spark, root).observations, SEASON))


def savgol_smooth(spark, root):
    obs = ingest.filter_season(study(spark, root).observations, SEASON)
    return series.savgol_smooth(obs, WINDOW, ORDER)


def smooth_season(spark, root):
    return jobs.write_smoothed(study(spark, root), jobs.new_store(spark, "smoothed"), SEASON, WINDOW, ORDER)


def smoothed_summary(spark, root):
    return series.smoothed_summary(_curves(spark, root), SEASON)


def series_lookup(spark, root):
    s = study(spark, root)
    first = ingest.filter_season(s.observations, SEASON).orderBy("location_no").select("location_id").first()
    target = first["location_id"] if first else "LOC_0000"
    obs = s.observations.where(F.col("location_id") == F.lit(target))
    return series.series_lookup(series.smooth_season(obs, SEASON, WINDOW, ORDER), target)


def location_peaks(spark, root):
    return series.location_peaks(_curves(spark, root))


def season_shift(spark, root):
    return series.season_shift(series.location_peaks(_curves(spark, root, SEASON)),
                               series.location_peaks(_curves(spark, root, OTHER_SEASON)))


def growing_cycles(spark, root):
    return cycles.growing_cycles(study(spark, root).observations, WINDOW, ORDER)


def crop_calendar(spark, root):
    """Fields that grow, ripen, start, peak and end a crop, for each day of each season."""
    return cycles.crop_calendar(keep_table(cycles.curves_with_cycles(study(spark, root).observations, WINDOW, ORDER), "curves"))


def smoothing_preview(spark, root):
    observed = ingest.filter_season(study(spark, root).observations, SEASON)
    drawn = selection.seeded_pick(observed, "location_no", PREVIEW_SIZE, PREVIEW_SEED)
    return series.smooth_season(observed.join(drawn, "location_no", "left_semi"), SEASON, WINDOW, ORDER)


# ---- selection ------------------------------------------------------------
def select_disc(spark, root):
    s = study(spark, root)
    return selection.select_disc(s.actions, s.selectable)


def select_random(spark, root):
    s = study(spark, root)
    return selection.select_random(s.actions, s.selectable)


def selection_from_json(spark, root):
    s = study(spark, root)
    return selection.selection_from_json(s.actions, s.selectable)


def selection_edits(spark, root):
    return study(spark, root).selection


def selection_count(spark, root):
    s = study(spark, root)
    return selection.selection_count(s.actions, s.selection)


def selection_export(spark, root):
    return selection.selection_export(study(spark, root).selection)


def selection_audit(spark, root):
    s = study(spark, root)
    return selection.selection_audit(s.actions, s.selectable, s.selection)


def _session_rows(spark, root):
    s = study(spark, root)
    return s.selected_rows(s.default_session(), WINDOW, ORDER)


def filter_selected(spark, root):
    return _session_rows(spark, root)


def head_rows(spark, root):
    return _session_rows(spark, root).orderBy("location_no", "obs_date").limit(5)


def selection_raster(spark, root):
    s = study(spark, root)
    session = s.default_session()
    season = s.session_season(session)
    rows, cols = s.grid_shape
    present = s.selectable.where(F.col("season") == F.lit(season))
    chosen = s.selection.where(F.col("session_id") == F.lit(session)).select(
        "location_no", F.lit(True).alias("_sel"))
    top = present.join(chosen, "location_no", "left").groupBy("grid_row", "grid_col").agg(
        F.max_by(F.when(F.col("_sel"), 2).otherwise(1), "location_no").alias("code"))
    return grid.fill_raster(grid.grid_cells(s.ingest.axes, cols), top)


def selection_preview(spark, root):
    rows = _session_rows(spark, root)
    drawn = selection.seeded_pick(rows, "location_no", PREVIEW_SIZE, PREVIEW_SEED)
    return rows.join(drawn, "location_no", "left_semi")


# ---- requests, alignment and distances ------------------------------------
def validate_run_requests(spark, root):
    return study(spark, root).requests


def _run_view(s: Study, df: DataFrame) -> DataFrame:
    return s.per_run(df)


def pivot_series(spark, root):
    s = study(spark, root)
    return _run_view(s, s.aligned).select("run_id", "location_no", "location_id", "n_dates", "series")


def edge_fill(spark, root):
    s = study(spark, root)
    return s.run_series


def series_pairs(spark, root):
    s = study(spark, root)
    return _run_view(s, distance.series_pairs(s.filled, DISTANCE_KEY)).select("run_id", "a", "b", "n_dates")


def dtw_workload(spark, root):
    s = study(spark, root)
    rows = s.key_rows.select(*DISTANCE_KEY, "location_no", "obs_date")
    counted = _run_view(s, distance.dtw_workload(rows, DISTANCE_KEY)).drop(*DISTANCE_KEY)
    return s.runs.select("run_id").join(counted, "run_id", "left").fillna(0).fillna(
        {"matrix_shape": "0 × 0", "locations_text": "0", "size_text": "~0.0 MB"})  # runs with an empty selection too


def dtw_distances(spark, root):
    s = study(spark, root)
    return _run_view(s, s.key_distances).select("run_id", "a", "b", "distance")


def nearest_series(spark, root):
    s = study(spark, root)
    near = _run_view(s, distance.nearest_series(s.key_distances, DISTANCE_KEY, NEAREST_K))
    names = s.selectable.select(F.col("location_no").alias("neighbour_no"),
                                F.col("location_id").alias("neighbour_id")).distinct()
    return near.join(names, "neighbour_no").select(
        "run_id", "location_no", "rank", "neighbour_no", "neighbour_id", "distance")


def core_distances(spark, root):
    return study(spark, root).cores


def mutual_reachability(spark, root):
    return study(spark, root).reachability


def spanning_tree(spark, root):
    return study(spark, root).tree


def _distances(spark: SparkSession) -> PublishedTables:
    """Stored distances, in Spark's warehouse, where later sessions find them again."""
    return PublishedTables(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/series_distances")


def distance_store(spark, root):
    return jobs.store_distances(study(spark, root), _distances(spark))


def hdbscan_labels(spark, root):
    return study(spark, root).labels


def cluster_series(spark, root):
    s = study(spark, root)
    return s.run_series.join(s.labels.select("run_id", "location_no", "cluster_id"),
                             ["run_id", "location_no"]).select(
        "run_id", "location_no", "location_id", "series", "cluster_id")


def cluster_run(spark, root, run_id: int | None = None):
    """Labels of one request's series, or of those of all valid requests; a rejected request has none."""
    s = study(spark, root)
    return (s if run_id is None else s.of_runs([run_id])).cluster_runs


def cluster_run_batch(spark, root, out: str | None = None):
    """Labels of all valid runs; `out` is the folder of an earlier batch that was stopped."""
    return jobs.run_batch(study(spark, root), PublishedTables(spark, out) if out else jobs.new_store(spark, "runs"))


def recluster_from_store(spark, root):
    s = study(spark, root)
    jobs.store_distances(s, _distances(spark))
    return jobs.recluster_from_store(s, _distances(spark))


def density_sweep(spark, root):
    return study(spark, root).density_sweep()


def classify_season(spark, root):
    return study(spark, root).classify_season()


def cluster_quality(spark, root):
    """How well separated each cluster of every valid run is, and its most typical location."""
    s = study(spark, root)
    return separation.cluster_quality(s.per_run(s.key_distances).select("run_id", "a", "b", "distance"), s.labels)


def season_transitions(spark, root):
    return study(spark, root).season_transitions((SEASON, OTHER_SEASON))


def cluster_counts(spark, root):
    s = study(spark, root)
    per = s.labels.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count_distinct(F.when(F.col("cluster_id") >= 0, F.col("cluster_id"))).alias("n_clusters"),
        F.count_if(F.col("cluster_id") == -1).alias("n_noise"),
    )
    zero = F.lit(0).cast("long")
    return s.runs.select("run_id").join(per, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("n_series"), zero).alias("n_series"),
        F.coalesce(F.col("n_clusters"), zero).alias("n_clusters"),
        F.coalesce(F.col("n_noise"), zero).alias("n_noise"),
        (F.coalesce(F.col("n_series"), zero) - F.coalesce(F.col("n_noise"), zero)).alias("n_clustered"),
    )


# ---- reporting ------------------------------------------------------------
def status_label_query(spark, root):
    return study(spark, root).statuses


def attach_labels(spark, root):
    s = study(spark, root)
    labelled = phenology.attach_labels(s.season_curves_per_run(), s.statuses)
    return labelled.select("*", F.posexplode("smooth").alias("_i", "value_smooth")).select(
        "run_id", "location_no", "location_id", F.date_add("first_date", F.col("_i")).alias("obs_date"), "value_smooth",
        "cluster_id", "status", "grid_row", "grid_col")


def filter_clustered(spark, root):
    return study(spark, root).clustered


def cluster_order(spark, root):
    return phenology.cluster_order(study(spark, root).statuses)


def cluster_profile(spark, root):
    return study(spark, root).profile


def peak_date(spark, root):
    return phenology.peak_date(study(spark, root).profile)


def phenology_metrics(spark, root):
    s = study(spark, root)
    return phenology.phenology_metrics(s.profile, s.clustered)


def phenology_report(spark, root, run_id: int | None = None, out: str | None = None):
    """Write the tables of one run, or of all valid ones, and return the phenology table as stored."""
    s = study(spark, root)
    store = PublishedTables(spark, out) if out else jobs.new_store(spark, "reports")
    jobs.write_reports(s if run_id is None else s.of_runs([run_id]), store)
    return jobs.read_reports(store, "phenology", None if run_id is None else [run_id]).orderBy("run_id", "cluster_id")


def profile_bands(spark, root):
    return phenology.profile_bands(study(spark, root).profile)


def cluster_raster(spark, root):
    return study(spark, root).cluster_raster()


def label_agreement(spark, root):
    s = study(spark, root)
    return phenology.label_agreement(s.labels, s.run_pairs())


def wide_series_export(spark, root):
    """Aligned series of every run as one wide table: one column per calendar position."""
    s = study(spark, root)
    aligned = s.per_run(s.aligned)
    longest = aligned.agg(F.max("n_dates")).first()[0] or 0
    cols = [F.get(F.col("series"), F.lit(i)).alias(f"d{i:03d}") for i in range(longest)]
    return aligned.select("run_id", "location_no", "location_id", *cols)


def scalar_functions(spark, root):
    """The shared expressions applied to real rows: ids, rounding, labels, formats, JSON."""
    s = study(spark, root)
    locs = s.ingest.locations
    labelled = locs.join(s.labels.select("location_no", "cluster_id").groupBy("location_no").agg(
        F.min("cluster_id").alias("cluster_id")), "location_no", "left")
    status = status_label(F.coalesce(F.col("cluster_id"), F.lit(-2)))
    return labelled.select(
        "location_no",
        location_id(F.col("location_no")).alias("padded_id"),
        round_half_even(F.col("lat")).alias("lat_rounded"),
        round_half_even(F.col("lon")).alias("lon_rounded"),
        status.alias("status"),
        cluster_number(status).alias("cluster_number"),
        thousands(F.col("n_days") * 1000).alias("days_text"),
        megabytes_text(F.col("n_days") / 10.0).alias("size_text"),
        F.date_format("first_date", "yyyy-MM-dd").alias("first_text"),
        ids_json(F.array(F.col("location_id"))).alias("id_json"),
    )
