"""Ingest: de-duplicate readings, number locations and index the grid.

The result is the observations table, one row per location and calendar day,
with location ids and grid cells assigned over all seasons together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoflow.functions.scalars import location_id, round_half_even
from phenoflow.operators.ordinal import global_ordinal
from phenoflow.sources.readings import ingestable_readings
from phenoflow.sources.tables import Tables

OBSERVATION_COLUMNS = [
    "season", "location_no", "location_id", "lat", "lon", "grid_row", "grid_col",
    "obs_date", "value", "file_id", "line_no",
]


def dedupe_observations(scan: DataFrame, *also_by: str, **further: Column) -> DataFrame:
    """One reading per exact (lat, lon, calendar day): earliest file, then earliest line.

    `scan` is readings_scan output without quarantined rows.  The winner is
    picked with `min_by`, which Spark aggregates partially before the
    shuffle, so a sensor logging many times a day collapses map-side.
    `also_by` names columns that are part of the key, and `further` aggregates over
    all readings of a key become columns too.
    """
    winner = F.min_by(
        F.struct("season", "file_id", "line_no", "obs_time", "value"),
        F.struct("file_rank", "line_no"),
    )
    aggregates = [column.alias(name) for name, column in further.items()]
    return scan.groupBy("lat", "lon", "obs_date", *also_by).agg(winner.alias("w"), *aggregates).select(
        "lat", "lon", "obs_date", "w.season", "w.file_id", "w.line_no", "w.obs_time", "w.value", *also_by, *further
    )


def duplicate_conflicts(scan: DataFrame) -> DataFrame:
    """Coordinate-day keys read on two or more distinct lines, and which line won.

    The lines of a key are gathered once and counted there, so readings are shuffled once.
    """
    lines = F.collect_set(F.struct("file_rank", "line_no", "file_id", "value"))
    distinct = lambda *names: F.size(F.array_distinct(F.transform("lines", lambda x: F.struct(*[x[n] for n in names])))).cast("long")
    values = F.array_distinct(F.array_compact(F.transform("lines", lambda x: x["value"] + F.lit(0.0))))  # -0.0 equals 0.0
    per_key = scan.groupBy("lat", "lon", "obs_date").agg(lines.alias("lines")).where(F.size("lines") >= 2).select(
        "lat", "lon", "obs_date", distinct("file_id", "line_no").alias("n_lines"), distinct("file_id").alias("n_files"),
        F.size(values).cast("long").alias("n_values"), F.array_min("lines").alias("w"))
    return per_key.where(F.col("n_lines") >= 2).select(
        "lat", "lon", "obs_date", "n_lines", "n_files", "n_values",
        (F.col("n_values") >= 2).alias("conflicting"),
        F.col("w.file_id").alias("winner_file_id"),
        F.col("w.line_no").alias("winner_line_no"),
        F.col("w.value").alias("winner_value"),
    )


def location_ids(dedup: DataFrame) -> DataFrame:
    """Number every distinct exact (lat, lon) in ascending lat, then lon order."""
    per_location = dedup.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    numbered = global_ordinal(per_location, ["lat", "lon"], "location_no")
    return numbered.select(
        "location_no", location_id(F.col("location_no")).alias("location_id"),
        "lat", "lon", "n_days", "first_date", "last_date",
    )


def grid_index(locations: DataFrame) -> DataFrame:
    """Grid rows from rounded latitudes (north first) and columns from rounded longitudes.

    Each axis has one row per distinct rounded value, a table that grows with
    the side of the survey area rather than its area, so one ordered window
    over it is cheap.
    """
    rows = (
        locations.groupBy(round_half_even(F.col("lat")).alias("rounded"))
        .agg(F.count(F.lit(1)).alias("n_locations"))
        .withColumn("idx", (F.dense_rank().over(Window.orderBy(F.col("rounded").desc())) - 1).cast("int"))
        .withColumn("axis", F.lit("row"))
    )
    cols = (
        locations.groupBy(round_half_even(F.col("lon")).alias("rounded"))
        .agg(F.count(F.lit(1)).alias("n_locations"))
        .withColumn("idx", (F.dense_rank().over(Window.orderBy(F.col("rounded").asc())) - 1).cast("int"))
        .withColumn("axis", F.lit("col"))
    )
    return rows.unionByName(cols).select("axis", "rounded", "idx", "n_locations")


def locate(locations: DataFrame, axes: DataFrame) -> DataFrame:
    """Attach grid_row and grid_col to each location from its rounded coordinates."""
    row_axis = axes.where(F.col("axis") == "row").select(
        F.col("rounded").alias("_rlat"), F.col("idx").alias("grid_row"))
    col_axis = axes.where(F.col("axis") == "col").select(
        F.col("rounded").alias("_rlon"), F.col("idx").alias("grid_col"))
    return (
        locations.withColumn("_rlat", round_half_even(F.col("lat")))
        .withColumn("_rlon", round_half_even(F.col("lon")))
        .join(row_axis, "_rlat")
        .join(col_axis, "_rlon")
        .drop("_rlat", "_rlon")
    )


def grid_shape(axes: DataFrame) -> DataFrame:
    """One row: grid height (distinct rounded latitudes) and width (longitudes)."""
    return axes.agg(
        F.count_if(F.col("axis") == "row").cast("int").alias("grid_rows"),
        F.count_if(F.col("axis") == "col").cast("int").alias("grid_cols"),
    )


def attach_locations(dedup: DataFrame, located: DataFrame) -> DataFrame:
    """Observation rows with their location's number, id and cell."""
    keys = located.select("lat", "lon", "location_no", "location_id", "grid_row", "grid_col")
    return dedup.join(keys, ["lat", "lon"]).select(*OBSERVATION_COLUMNS)


@dataclass(frozen=True)
class Ingest:
    """The tables one ingest produces, sharing one lineage."""

    scan: DataFrame          # readings of known files, quarantined rows removed
    dedup: DataFrame         # one reading per (lat, lon, obs_date)
    locations: DataFrame     # location_ids with grid_row, grid_col
    axes: DataFrame          # grid_index
    observations: DataFrame  # load_observations

    def shape(self) -> DataFrame:
        return grid_shape(self.axes)


def ingest(tables: Tables) -> Ingest:
    """Raw readings and manifest to clean observations with ids and grid cells."""
    scan = ingestable_readings(tables)
    dedup = dedupe_observations(scan)
    ids = location_ids(dedup)
    axes = grid_index(ids)
    located = locate(ids, axes)
    return Ingest(scan, dedup, located, axes, attach_locations(dedup, located))


def load_observations(tables: Tables) -> DataFrame:
    """Clean observations: one row per (location_no, obs_date), all seasons."""
    return ingest(tables).observations


def filter_season(observations: DataFrame, season: str) -> DataFrame:
    """Observations of one season tag, whatever year their dates fall in."""
    return observations.where(F.col("season") == F.lit(season))


def sort_observations(observations: DataFrame) -> DataFrame:
    """All observations in ascending lat, lon and date order."""
    return observations.orderBy("lat", "lon", "obs_date")


# DuckDB statement of the clean observations (load_observations), used to test
# the job: earliest file then line wins per (lat, lon, day); ids by (lat, lon);
# cells by coordinates rounded half to even at five decimals.
OBSERVATIONS_SQL = """
WITH files AS (
  SELECT file_id, season, row_number() OVER (ORDER BY season, file_name, file_id) AS file_rank
  FROM scene_files),
scan AS (
  SELECT r.file_id, r.line_no, f.file_rank, f.season, r.lat, r.lon,
         CAST(r.obs_time AS DATE) AS obs_date,
         CASE WHEN isnan(r.ndvi) THEN NULL ELSE r.ndvi END AS value
  FROM ndvi_readings r JOIN files f ON r.file_id = f.file_id
  WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL AND r.obs_time IS NOT NULL),
dedup AS (
  SELECT * FROM scan
  QUALIFY row_number() OVER (PARTITION BY lat, lon, obs_date ORDER BY file_rank, line_no) = 1),
locs AS (
  SELECT lat, lon, CAST(row_number() OVER (ORDER BY lat, lon) - 1 AS BIGINT) AS location_no,
         lat * 100000.0 AS ylat, lon * 100000.0 AS ylon
  FROM (SELECT DISTINCT lat, lon FROM dedup)),
rounded AS (
  SELECT lat, lon, location_no,
         CASE WHEN ylat - floor(ylat) = 0.5
              THEN CASE WHEN floor(ylat) % 2 = 0 THEN floor(ylat) ELSE floor(ylat) + 1 END
              ELSE round(ylat) END / 100000.0 AS rlat,
         CASE WHEN ylon - floor(ylon) = 0.5
              THEN CASE WHEN floor(ylon) % 2 = 0 THEN floor(ylon) ELSE floor(ylon) + 1 END
              ELSE round(ylon) END / 100000.0 AS rlon
  FROM locs),
grid_rows AS (
  SELECT rlat, CAST(dense_rank() OVER (ORDER BY rlat DESC) - 1 AS INTEGER) AS grid_row
  FROM (SELECT DISTINCT rlat FROM rounded)),
grid_cols AS (
  SELECT rlon, CAST(dense_rank() OVER (ORDER BY rlon) - 1 AS INTEGER) AS grid_col
  FROM (SELECT DISTINCT rlon FROM rounded))
SELECT d.season, l.location_no, printf('LOC_%04d', l.location_no) AS location_id, d.lat, d.lon,
       gr.grid_row, gc.grid_col, d.obs_date, d.value, d.file_id, d.line_no
FROM dedup d
JOIN rounded l ON d.lat = l.lat AND d.lon = l.lon
JOIN grid_rows gr ON l.rlat = gr.rlat
JOIN grid_cols gc ON l.rlon = gc.rlon
"""

# DuckDB statement of location_ids over the same observations.
LOCATION_IDS_SQL = """
WITH obs AS (""" + OBSERVATIONS_SQL + """)
SELECT location_no, location_id, lat, lon, count(*) AS n_days,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM obs GROUP BY location_no, location_id, lat, lon
"""

# DuckDB statement of grid_index: distinct rounded values per axis with their rank.
GRID_INDEX_SQL = """
WITH obs AS (""" + OBSERVATIONS_SQL + """),
locs AS (SELECT DISTINCT location_no, lat, lon, grid_row, grid_col FROM obs),
r AS (SELECT lat * 100000.0 AS ylat, lon * 100000.0 AS ylon, grid_row, grid_col FROM locs),
rr AS (
  SELECT CASE WHEN ylat - floor(ylat) = 0.5
              THEN CASE WHEN floor(ylat) % 2 = 0 THEN floor(ylat) ELSE floor(ylat) + 1 END
              ELSE round(ylat) END / 100000.0 AS rlat,
         CASE WHEN ylon - floor(ylon) = 0.5
              THEN CASE WHEN floor(ylon) % 2 = 0 THEN floor(ylon) ELSE floor(ylon) + 1 END
              ELSE round(ylon) END / 100000.0 AS rlon,
         grid_row, grid_col
  FROM r)
SELECT 'row' AS axis, rlat AS rounded, min(grid_row) AS idx, count(*) AS n_locations FROM rr GROUP BY rlat
UNION ALL
SELECT 'col' AS axis, rlon AS rounded, min(grid_col) AS idx, count(*) AS n_locations FROM rr GROUP BY rlon
"""
