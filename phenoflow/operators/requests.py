"""Clustering requests: defaults, validation and the context each valid run needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoflow.operators.selection import session_seasons

# Defaults for request parameters left empty.
DEFAULT_WINDOW = 31
DEFAULT_ORDER = 2
DEFAULT_MIN_CLUSTER_SIZE = 3
DEFAULT_MIN_SAMPLES = 2
DEFAULT_EPSILON = 0.05

# Accepted parameter ranges, inclusive.
WINDOW_RANGE = (5, 61)
ORDER_RANGE = (1, 5)
MIN_CLUSTER_SIZE_RANGE = (2, 20)
MIN_SAMPLES_RANGE = (1, 10)
EPSILON_RANGE = (0.0, 0.5)

# Columns that identify a distance computation: requests sharing them share distances.
DISTANCE_KEY = ["session_id", "window_size", "poly_order"]


def validate_run_requests(runs: DataFrame, actions: DataFrame) -> DataFrame:
    """Every request once, with defaults applied and the first rule it breaks, if any."""
    known = actions.select("session_id").distinct().withColumn("_known", F.lit(True))
    w = F.coalesce(F.col("window_size"), F.lit(DEFAULT_WINDOW))
    p = F.coalesce(F.col("poly_order"), F.lit(DEFAULT_ORDER))
    mcs = F.coalesce(F.col("min_cluster_size"), F.lit(DEFAULT_MIN_CLUSTER_SIZE))
    ms = F.coalesce(F.col("min_samples"), F.lit(DEFAULT_MIN_SAMPLES))
    eps = F.coalesce(F.col("epsilon"), F.lit(DEFAULT_EPSILON))
    filled = runs.dropDuplicates(["run_id"]).select(
        "run_id", "session_id",
        w.cast("int").alias("window_size"), p.cast("int").alias("poly_order"),
        mcs.cast("int").alias("min_cluster_size"), ms.cast("int").alias("min_samples"),
        eps.cast("double").alias("epsilon"),
    ).join(known, "session_id", "left")

    def outside(c, lo_hi):
        return (F.col(c) < lo_hi[0]) | (F.col(c) > lo_hi[1])

    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_session"))
        .when((F.col("window_size") % 2 == 0) | outside("window_size", WINDOW_RANGE), F.lit("bad_window"))
        .when(outside("poly_order", ORDER_RANGE) | (F.col("poly_order") >= F.col("window_size")),
              F.lit("bad_order"))
        .when(outside("min_cluster_size", MIN_CLUSTER_SIZE_RANGE), F.lit("bad_min_cluster_size"))
        .when(outside("min_samples", MIN_SAMPLES_RANGE), F.lit("bad_min_samples"))
        .when(outside("epsilon", EPSILON_RANGE), F.lit("bad_epsilon"))
    )
    return filled.select(
        "run_id", "session_id", "window_size", "poly_order", "min_cluster_size", "min_samples",
        "epsilon", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_runs(runs: DataFrame, actions: DataFrame) -> DataFrame:
    """Accepted requests with their session's season: the context of a clustering run."""
    checked = validate_run_requests(runs, actions).where("valid").drop("valid", "reason")
    seasons = session_seasons(actions).select("session_id", "season")
    return checked.join(seasons, "session_id")


# DuckDB statement of validate_run_requests: defaults, then the first broken rule.
VALIDATE_RUN_REQUESTS_SQL = """
WITH r AS (
  SELECT DISTINCT run_id, session_id,
         CAST(coalesce(window_size, 31) AS INTEGER) AS window_size,
         CAST(coalesce(poly_order, 2) AS INTEGER) AS poly_order,
         CAST(coalesce(min_cluster_size, 3) AS INTEGER) AS min_cluster_size,
         CAST(coalesce(min_samples, 2) AS INTEGER) AS min_samples,
         coalesce(epsilon, 0.05) AS epsilon
  FROM cluster_runs),
v AS (
  SELECT r.*,
         CASE WHEN r.session_id NOT IN (SELECT session_id FROM selection_actions) THEN 'unknown_session'
              WHEN window_size % 2 = 0 OR window_size < 5 OR window_size > 61 THEN 'bad_window'
              WHEN poly_order < 1 OR poly_order > 5 OR poly_order >= window_size THEN 'bad_order'
              WHEN min_cluster_size < 2 OR min_cluster_size > 20 THEN 'bad_min_cluster_size'
              WHEN min_samples < 1 OR min_samples > 10 THEN 'bad_min_samples'
              WHEN epsilon < 0 OR epsilon > 0.5 THEN 'bad_epsilon' END AS reason
  FROM r)
SELECT run_id, session_id, window_size, poly_order, min_cluster_size, min_samples, epsilon,
       reason IS NULL AS valid, reason
FROM v
"""
