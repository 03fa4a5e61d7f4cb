"""Explicit schemas and readers for the four input tables.

Columns are always selected by name and cast to the declared type, so a file
whose columns come in another order, or carry extra columns, reads the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("obs_time", T.TimestampNTZType()),
    T.StructField("ndvi", T.DoubleType()),
    T.StructField("cloud_pct", T.DoubleType()),
])

FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("tile_id", T.IntegerType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

ACTIONS_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("season", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("grid_row", T.IntegerType()),
    T.StructField("grid_col", T.IntegerType()),
    T.StructField("radius", T.IntegerType()),
    T.StructField("sample_size", T.IntegerType()),
    T.StructField("sample_seed", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("acted_at", T.TimestampNTZType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("window_size", T.IntegerType()),
    T.StructField("poly_order", T.IntegerType()),
    T.StructField("min_cluster_size", T.IntegerType()),
    T.StructField("min_samples", T.IntegerType()),
    T.StructField("epsilon", T.DoubleType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table and conform it to `schema` by column name."""
    return conform(spark.read.parquet(path), schema)


@dataclass(frozen=True)
class Tables:
    """The input tables of one data set, found as `<root>/<name>.parquet`."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def readings(self) -> DataFrame:
        return read_parquet(self.spark, self.path("ndvi_readings"), READINGS_SCHEMA)

    def files(self) -> DataFrame:
        return read_parquet(self.spark, self.path("scene_files"), FILES_SCHEMA)

    def actions(self) -> DataFrame:
        return read_parquet(self.spark, self.path("selection_actions"), ACTIONS_SCHEMA)

    def runs(self) -> DataFrame:
        return read_parquet(self.spark, self.path("cluster_runs"), RUNS_SCHEMA)
