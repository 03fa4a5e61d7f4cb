"""Location catalog, data-set summaries and dense grid maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def location_catalog(observations: DataFrame) -> DataFrame:
    """One row per location: id, coordinates, cell, sorted seasons and reading counts."""
    per_season = observations.groupBy(
        "location_no", "location_id", "lat", "lon", "grid_row", "grid_col", "season"
    ).agg(F.count(F.lit(1)).alias("n_obs"), F.count("value").alias("n_values"))
    return per_season.groupBy("location_no", "location_id", "lat", "lon", "grid_row", "grid_col").agg(
        F.sort_array(F.collect_list("season")).alias("seasons"),
        F.sum("n_obs").cast("long").alias("n_obs"),
        F.sum("n_values").cast("long").alias("n_values"),
    )


def dataset_summary(observations: DataFrame, shape: DataFrame) -> DataFrame:
    """Locations, rows, null readings and date range, overall ('all') and per season.

    Rows are first reduced to one per (season, location), so the distinct
    location counts run over that much smaller table.
    """
    per_loc = observations.groupBy("season", "location_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.min("obs_date").alias("d0"),
        F.max("obs_date").alias("d1"),
    )
    measures = [
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("nulls").cast("long").alias("n_null_values"),
        F.min("d0").alias("first_date"),
        F.max("d1").alias("last_date"),
    ]
    by_season = per_loc.groupBy(F.col("season").alias("scope")).agg(
        F.count(F.lit(1)).alias("n_locations"), *measures)
    overall = per_loc.groupBy("location_no").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
        F.min("d0").alias("d0"), F.max("d1").alias("d1"),
    ).agg(F.count(F.lit(1)).alias("n_locations"), *measures).withColumn("scope", F.lit("all"))
    return (
        by_season.unionByName(overall)
        .crossJoin(F.broadcast(shape))  # one-row grid shape
        .select("scope", "n_locations", "n_rows", "n_null_values", "first_date", "last_date",
                "grid_rows", "grid_cols")
    )


def cell_collisions(observations: DataFrame) -> DataFrame:
    """Grid cells shared by two or more distinct locations."""
    per_loc = observations.groupBy("grid_row", "grid_col", "location_no", "location_id").agg(
        F.collect_set("season").alias("seasons"))
    per_cell = per_loc.groupBy("grid_row", "grid_col").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.sort_array(F.collect_list(F.struct("location_no", "location_id"))).alias("_locs"),
        F.max("location_no").alias("top_location_no"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("seasons")))).alias("seasons"),
    )
    return per_cell.where(F.col("n_locations") >= 2).select(
        "grid_row", "grid_col", "n_locations",
        F.transform("_locs", lambda x: x["location_id"]).alias("location_ids"),
        "top_location_no", "seasons",
    )


def grid_cells(axes: DataFrame, grid_cols: int) -> DataFrame:
    """Every (grid_row, grid_col) of the grid: each row index expands to its columns."""
    return axes.where(F.col("axis") == "row").select(
        F.col("idx").alias("grid_row"),
        F.explode(F.sequence(F.lit(0), F.lit(grid_cols - 1))).alias("grid_col"),
    ) if grid_cols > 0 else axes.where(F.lit(False)).select(
        F.col("idx").alias("grid_row"), F.col("idx").alias("grid_col"))


def fill_raster(cells: DataFrame, coded: DataFrame) -> DataFrame:
    """Dense raster: `coded` (grid_row, grid_col, code) over all cells, 0 elsewhere."""
    return cells.join(coded, ["grid_row", "grid_col"], "left").select(
        "grid_row", "grid_col", F.coalesce(F.col("code"), F.lit(0)).cast("int").alias("code"))


def occupancy_raster(observations: DataFrame, axes: DataFrame, grid_cols: int) -> DataFrame:
    """1 where a cell holds a location in any season, 0 where it is empty."""
    occupied = observations.select("grid_row", "grid_col").distinct().withColumn("code", F.lit(1))
    return fill_raster(grid_cells(axes, grid_cols), occupied)


def daily_coverage(observations: DataFrame) -> DataFrame:
    """Per season and day: locations observed, usable readings, out-of-range readings."""
    v = F.col("value")
    return observations.groupBy("season", "obs_date").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.count(v).alias("n_values"),
        F.count_if((v < -1) | (v > 1)).alias("n_out_of_range"),
    )


def daily_coverage_sql(observations_sql: str) -> str:
    """DuckDB statement of daily_coverage over the observations statement."""
    return f"""
WITH obs AS ({observations_sql})
SELECT season, obs_date, count(*) AS n_locations, count(value) AS n_values,
       count(*) FILTER (WHERE value < -1 OR value > 1) AS n_out_of_range
FROM obs GROUP BY season, obs_date
"""
