"""Jobs that write their tables and can be rerun after a stop.

Each job publishes to a folder of tables (`PublishedTables`).  A finished part, such
as a run or a distance key, becomes visible as a whole, and a rerun leaves out the
parts that are already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoflow.functions.scalars import status_label
from phenoflow.operators import distance, grid, phenology, series
from phenoflow.operators.ingest import load_observations
from phenoflow.operators.requests import DISTANCE_KEY
from phenoflow.plans.clustering import cluster_distances
from phenoflow.plans.observation_table import ObservationTable, received_files
from phenoflow.plans.storage import materialize
from phenoflow.plans.study import Study
from phenoflow.sources import readings
from phenoflow.sources.csv_exports import CsvExports
from phenoflow.sources.published import PublishedTables, shared_folder
from phenoflow.sources.tables import Tables

OBSERVATIONS = ("season string, location_no long, location_id string, lat double, lon double, grid_row int, grid_col int, "
                "obs_date date, value double, file_id long, line_no long")
SMOOTHED = ("season string, location_no long, location_id string, lat double, lon double, grid_row int, grid_col int, "
            "obs_date date, value double, value_smooth float")
DISTANCES = "session_id long, window_size int, poly_order int, a long, b long, distance double"

#: The tables written for every clustering run.
REPORTS = {
    "labels": "run_id long, location_no long, location_id string, cluster_id int, status string",
    "cluster_profile": "run_id long, status string, cluster_id int, obs_date date, mean double, std double, n_members long",
    "phenology": ("run_id long, status string, cluster_id int, n_locations long, peak_value double, peak_date date, "
                  "min_value double, amplitude double, mean_value double, mean_std double"),
    "cluster_map": "run_id long, grid_row int, grid_col int, code int",
    "profile_bands": "run_id long, status string, obs_date date, mean double, lower double, upper double, y_min double, y_max double",
}
REJECTED = ("run_id long, session_id long, window_size int, poly_order int, min_cluster_size int, min_samples int, "
            "epsilon double, reason string")

#: Runs whose tables are computed and published together.
RUNS_AT_ONCE = 40


def new_store(spark: SparkSession, name: str) -> PublishedTables:
    """Published tables in a new folder that all executors see."""
    return PublishedTables(spark, shared_folder(spark, name))


def _publish_whole(store: PublishedTables, tables: dict[str, DataFrame], part: str = "all") -> None:
    store.publish([(name, part, store.write(name, rows.withColumn("part", F.lit(part)))) for name, rows in tables.items()])


def write_observations(study: Study, store: PublishedTables) -> DataFrame:
    """Write the observations by season, the readings left out, the location catalog and the grid's size.

    Returns the stored observations; a filter on the season reads only its files.
    """
    out = study.observations.withColumn("part", F.lit("all"))
    unusable = readings.readings_validation(study.tables).filter("quarantined").drop("quarantined")
    others = {"quarantine": unusable, "locations": grid.location_catalog(study.observations), "grid_shape": study.ingest.shape()}
    store.publish([("observations", "all", store.write("observations", out, "season"))])
    _publish_whole(store, others)
    return store.read("observations", OBSERVATIONS)


def write_smoothed(study: Study, store: PublishedTables, season: str, window: int, order: int) -> DataFrame:
    """Write one season's smoothed series, and return them as stored."""
    smoothed = series.smooth_season(study.observations, season, window, order)
    name = f"smoothed-{window}-{order}"
    store.publish([(name, season, store.write(name, smoothed.withColumn("part", F.lit(season))))])
    return store.read(name, SMOOTHED, [season])


def distance_parts(study: Study) -> dict[tuple, str]:
    """The part of the distance table that belongs to each distance key, named by the series themselves.

    A changed selection or changed readings give a part of their own; those of
    other keys are found again.
    """
    marks = study.filled.groupBy(*DISTANCE_KEY).agg(F.bit_xor(F.xxhash64("location_no", "series")).alias("mark")).collect()
    found = {tuple(r[:3]): f"{r[0]}-{r[1]}-{r[2]}-{r[3] % 2**64:016x}" for r in marks}  # one row for each key
    keys = [tuple(r) for r in study.distance_keys.select(*DISTANCE_KEY).collect()]
    return {key: found.get(key, "-".join(map(str, key))) for key in keys}


def store_distances(study: Study, store: PublishedTables) -> DataFrame:
    """Compute and store the distances of every distance key not stored yet; returns those of all keys.

    The size of the new computations is written first, to the table `workload`.
    """
    parts = distance_parts(study)
    stored = store.parts("distances")
    todo = {key: part for key, part in parts.items() if part not in stored}
    if todo:
        named = F.broadcast(study.spark.createDataFrame(
            [(*key, part) for key, part in todo.items()], "session_id long, window_size int, poly_order int, part string"))
        sizes = distance.dtw_workload(study.key_rows.join(named, DISTANCE_KEY).select(*DISTANCE_KEY, "location_no", "obs_date"), DISTANCE_KEY)
        _publish_parts(store, {"workload": sizes.join(named, DISTANCE_KEY)}, todo.values())
        if len(todo) == len(parts):
            new = study.key_distances  # all keys, which the study may have at hand
        else:
            new = distance.dtw_distances(study.filled.join(named.drop("part"), DISTANCE_KEY), DISTANCE_KEY)
        _publish_parts(store, {"distances": new.join(named, DISTANCE_KEY)}, todo.values())
    return store.read("distances", DISTANCES, list(parts.values()))


def _publish_parts(store: PublishedTables, tables: dict[str, DataFrame], parts) -> None:
    entries = []
    for name, rows in tables.items():
        mark = store.write(name, rows)
        entries += [(name, str(part), mark) for part in parts]
    store.publish(entries)


def recluster_from_store(study: Study, store: PublishedTables) -> DataFrame:
    """Labels of every valid run whose key is stored, computed from stored distances only."""
    stored = store.parts("distances")
    parts = {key: part for key, part in distance_parts(study).items() if part in stored}
    keys = F.broadcast(study.spark.createDataFrame(list(parts), "session_id long, window_size int, poly_order int"))
    runs = study.runs.join(keys, DISTANCE_KEY, "left_semi")
    members = study.filled.select(*DISTANCE_KEY, "location_no", "location_id")
    labels = cluster_distances(store.read("distances", DISTANCES, list(parts.values())), members, runs, DISTANCE_KEY)
    return labels.withColumn("status", status_label(F.col("cluster_id")))


def write_reports(study: Study, store: PublishedTables) -> None:
    """Write the labels, cluster profile, phenology table, map and bands of all runs of a study at once.

    A run without clusters is published too: its profile, table and bands are
    empty, and its map has none.
    """
    runs = [r["run_id"] for r in study.runs.select("run_id").collect()]
    profile = study.profile
    tables = {
        "labels": study.cluster_runs,
        "cluster_profile": profile,
        "phenology": phenology.phenology_metrics(profile, study.clustered),
        "cluster_map": study.cluster_raster(),
        "profile_bands": phenology.profile_bands(profile),
    }
    _publish_parts(store, {name: rows.withColumn("part", F.col("run_id").cast("string")) for name, rows in tables.items()}, runs)


def read_reports(store: PublishedTables, name: str, runs: list[int] | None = None) -> DataFrame:
    """One of the tables of `REPORTS`, for all finished runs or for some."""
    return store.read(name, REPORTS[name], None if runs is None else [str(run) for run in runs])


def run_batch(study: Study, store: PublishedTables, runs_at_once: int = RUNS_AT_ONCE) -> DataFrame:
    """Run every valid request that has no reports yet; returns the labels of all valid runs.

    Rejected requests are written first, with their reasons.  Runs that share a
    session, window and order go together, so that their distances are computed
    once.  A rerun after a stop goes on with the runs that were not published.
    """
    rejected = study.requests.filter("not valid").drop("valid")
    _publish_whole(store, {"rejected": rejected})
    valid = study.runs.select("run_id", *DISTANCE_KEY).orderBy(*DISTANCE_KEY, "run_id").collect()  # one row for each request
    done = store.parts("labels")
    batches, last = [[]], None
    for run in valid:
        if str(run["run_id"]) in done:
            continue
        if len(batches[-1]) >= runs_at_once and tuple(run[1:]) != last:
            batches.append([])
        batches[-1].append(run["run_id"])
        last = tuple(run[1:])
    for batch in filter(None, batches):
        write_reports(study.of_runs(batch), store)
    return read_reports(store, "labels", [run["run_id"] for run in valid])


def load_csv_exports(spark: SparkSession, root: str, exports: str, quarantine: str) -> DataFrame:
    """Clean observations from a folder of CSV exports; unreadable lines are written to `quarantine`, a new folder.

    `root` holds the manifest of the exports.
    """
    tables = CsvExports(spark, root, exports)
    tables.unreadable().write.parquet(quarantine)
    return load_observations(tables).drop("line_no")


def merge_observations(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    """Observations of all files that arrived until a time, the later ones merged into a stored table.

    Files that arrived by `since` (by default, half of them) are loaded first; the
    others arrive as one batch.
    """
    tables = Tables(spark, root)
    table = ObservationTable(new_store(spark, "observations"))
    received = received_files(tables, until=until)
    first = received_files(tables, until=since) if since is not None else received[: len(received) // 2]
    table.merge(tables, first)
    table.merge(tables, [i for i in received if i not in first])
    return table.observations()
