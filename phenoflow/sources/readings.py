"""Raw reading scan, validation and per-file audit.

A reading line belongs to an export file; the file's manifest row gives its
season tag and its precedence (`file_rank`).  Validation decides which lines
may reach ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoflow.sources.tables import Tables

# Quarantine and flag reasons, in the order they are tested.
REASONS = ["unknown_file", "null_coordinate", "null_time", "nan_value", "out_of_range"]
QUARANTINE_REASONS = ["unknown_file", "null_coordinate", "null_time"]


def ranked_files(files: DataFrame) -> DataFrame:
    """Manifest rows with `file_rank`: 1-based position by season, file name, file id.

    The manifest grows by ten rows per survey tile, so a single ordered window
    over it stays small next to the readings it ranks.
    """
    order = Window.orderBy("season", "file_name", "file_id")
    return files.withColumn("file_rank", F.row_number().over(order).cast("long"))


def nan_to_null(c):
    """NaN becomes NULL, so aggregates skip it as a missing reading."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def readings_scan(tables: Tables) -> DataFrame:
    """Every reading of a known file, tagged with its file's season and rank.

    Repeated lines stay repeated; readings of files missing from the manifest
    are left out.  `value` is the reading with NaN turned into NULL.
    """
    files = ranked_files(tables.files()).select("file_id", "file_rank", "season", "file_name")
    readings = tables.readings()
    return (
        readings.join(files, "file_id", "inner")
        .select(
            "file_id", "line_no", "file_rank", "season", "file_name", "lat", "lon", "obs_time",
            F.to_date("obs_time").alias("obs_date"),
            nan_to_null(F.col("ndvi")).alias("value"),
            "cloud_pct",
        )
    )


def _reason(known):
    ndvi = F.col("ndvi")
    return (
        F.when(~known, F.lit("unknown_file"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("null_coordinate"))
        .when(F.col("obs_time").isNull(), F.lit("null_time"))
        .when(F.isnan(ndvi), F.lit("nan_value"))
        .when((ndvi < -1) | (ndvi > 1), F.lit("out_of_range"))
    )


def readings_validation(tables: Tables) -> DataFrame:
    """Readings that break an ingest rule, with the first rule broken.

    Unknown files, null coordinates and null times are quarantined; NaN and
    out-of-range readings are only flagged and still reach ingest.
    """
    known_files = tables.files().select("file_id").distinct().withColumn("_known", F.lit(True))
    checked = (
        tables.readings()
        .join(known_files, "file_id", "left")
        .withColumn("reason", _reason(F.coalesce(F.col("_known"), F.lit(False))))
        .where(F.col("reason").isNotNull())
    )
    return checked.select(
        "file_id", "line_no", "reason",
        F.col("reason").isin(*QUARANTINE_REASONS).alias("quarantined"),
        "lat", "lon", "obs_time", "ndvi",
    )


def ingestable_readings(tables: Tables) -> DataFrame:
    """Scan rows that validation does not quarantine: known file, coordinates and time set."""
    return readings_scan(tables).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("obs_time").isNotNull()
    )


def file_audit(tables: Tables) -> DataFrame:
    """Per export file: declared against received lines, repeats, odd dates and delay.

    Aggregates in two steps, per (file, line) and then per file, so repeated
    lines are counted without a distinct-count expansion.
    """
    files = tables.files()
    season_of = files.select("file_id", F.col("season").alias("_season"))
    t = F.col("obs_time")
    per_line = (
        tables.readings()
        .join(season_of, "file_id", "inner")
        .groupBy("file_id", "line_no")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(t).alias("t0"),
            F.max(t).alias("t1"),
            F.count_if(t.isNotNull() & (F.year(t).cast("string") != F.col("_season"))).alias("off"),
            F.count_if(t.isNotNull() & (F.date_trunc("day", t) != t)).alias("timed"),
            F.count_if(F.col("ndvi").isNull() | F.isnan("ndvi")).alias("missing"),
        )
    )
    per_file = per_line.groupBy("file_id").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_received"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
        F.sum("off").alias("n_off_season"),
        F.sum("timed").alias("n_timed"),
        F.sum("missing").alias("n_missing"),
    )
    zero = F.lit(0).cast("long")
    out = files.join(per_file, "file_id", "left")
    n_rows = F.coalesce(F.col("n_rows").cast("long"), zero)
    n_received = F.coalesce(F.col("n_received").cast("long"), zero)
    return out.select(
        "file_id", "file_name", "season",
        F.col("n_lines").alias("n_declared"),
        n_rows.alias("n_rows"),
        n_received.alias("n_received"),
        (n_rows - n_received).alias("n_repeated"),
        "first_time", "last_time",
        F.coalesce(F.col("n_off_season").cast("long"), zero).alias("n_off_season"),
        F.coalesce(F.col("n_timed").cast("long"), zero).alias("n_timed"),
        F.coalesce(F.col("n_missing").cast("long"), zero).alias("n_missing"),
        (F.col("n_lines") == n_received).alias("complete"),
        (F.expr("timestampdiff(MICROSECOND, exported_at, arrived_at)") / F.lit(3.6e9)).alias("delay_hours"),
    )


# DuckDB statement of readings_validation: the first broken rule per reading.
READINGS_VALIDATION_SQL = """
WITH t AS (
  SELECT r.file_id, r.line_no,
         CASE WHEN f.file_id IS NULL THEN 'unknown_file'
              WHEN r.lat IS NULL OR r.lon IS NULL THEN 'null_coordinate'
              WHEN r.obs_time IS NULL THEN 'null_time'
              WHEN isnan(r.ndvi) THEN 'nan_value'
              WHEN r.ndvi < -1 OR r.ndvi > 1 THEN 'out_of_range' END AS reason,
         r.lat, r.lon, r.obs_time, r.ndvi
  FROM ndvi_readings r LEFT JOIN scene_files f ON r.file_id = f.file_id)
SELECT file_id, line_no, reason,
       reason IN ('unknown_file', 'null_coordinate', 'null_time') AS quarantined,
       lat, lon, obs_time, ndvi
FROM t WHERE reason IS NOT NULL
"""

# DuckDB statement of file_audit: one row per manifest file.
FILE_AUDIT_SQL = """
SELECT f.file_id, f.file_name, f.season, f.n_lines AS n_declared,
       count(r.file_id) AS n_rows,
       count(DISTINCT r.line_no) AS n_received,
       count(r.file_id) - count(DISTINCT r.line_no) AS n_repeated,
       min(r.obs_time) AS first_time, max(r.obs_time) AS last_time,
       count(*) FILTER (WHERE r.obs_time IS NOT NULL
                          AND CAST(year(r.obs_time) AS VARCHAR) <> f.season) AS n_off_season,
       count(*) FILTER (WHERE r.obs_time IS NOT NULL
                          AND CAST(r.obs_time AS DATE) <> r.obs_time) AS n_timed,
       count(*) FILTER (WHERE r.file_id IS NOT NULL AND (r.ndvi IS NULL OR isnan(r.ndvi))) AS n_missing,
       f.n_lines = count(DISTINCT r.line_no) AS complete,
       date_diff('microsecond', f.exported_at, f.arrived_at) / 3600000000.0 AS delay_hours
FROM scene_files f LEFT JOIN ndvi_readings r ON r.file_id = f.file_id
GROUP BY f.file_id, f.file_name, f.season, f.n_lines, f.exported_at, f.arrived_at
"""
