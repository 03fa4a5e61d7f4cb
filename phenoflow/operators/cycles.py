"""Crop cycles: every rise and fall of a field's smoothed curve within a season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoflow.operators import series

# How far the curve must fall on both sides of a peak.
FALL = 0.2


def _lows(values: list[float], equal_is_lower: bool) -> list[float]:
    """The lowest value between each day and the nearest higher day before it."""
    higher: list[tuple[float, float]] = []
    lows = []
    for v in values:
        low = v
        while higher and (higher[-1][0] < v or equal_is_lower and higher[-1][0] == v):
            low = min(low, higher.pop()[1])
        higher.append((v, low))
        lows.append(low)
    return lows


def find_cycles(curve: np.ndarray, fall: float = FALL) -> list[dict[str, int]]:
    """Start, peak and end position of each cycle of a curve; NaN days are passed over.

    A day is a peak if the curve falls by `fall` on each side of it before it
    rises higher; of equally high days the earlier counts as the higher one.
    """
    at = np.flatnonzero(~np.isnan(curve))
    v = curve[at]
    before = np.array(_lows(v.tolist(), False))
    after = np.array(_lows(v[::-1].tolist(), True))[::-1]
    peaks = np.flatnonzero(v - np.maximum(before, after) >= fall)
    bounds = [0, *peaks.tolist(), len(v) - 1]
    cycles = []
    for left, peak, right in zip(bounds, bounds[1:], bounds[2:]):
        start = peak - int(np.argmin(v[left:peak + 1][::-1]))
        end = peak + int(np.argmin(v[peak:right + 1]))
        cycles.append({"start": int(at[start]), "peak": int(at[peak]), "end": int(at[end])})
    return cycles


def _cycles(curves: pd.Series) -> pd.Series:
    return pd.Series([find_cycles(np.asarray(c, dtype=np.float64)) for c in curves], dtype=object)


def curves_with_cycles(observations: DataFrame, window: int = 31, order: int = 2) -> DataFrame:
    """One row per location and season: its smoothed curve from `first_date` on, and the `cycles` in it."""
    keys, carry = series.SERIES_KEYS, ["location_id"]
    cycles = F.pandas_udf(_cycles, "array<struct<start:int,peak:int,end:int>>")
    return series.smoothed_series(observations, window, order, keys, carry).select(*keys, *carry, "first_date", "smooth", cycles("smooth").alias("cycles"))


def growing_cycles(observations: DataFrame, window: int = 31, order: int = 2) -> DataFrame:
    """One row per crop cycle of every location and season, numbered by date."""
    return dated_cycles(curves_with_cycles(observations, window, order))


def dated_cycles(curves: DataFrame) -> DataFrame:
    """The cycles of `curves_with_cycles`, one row each, with their dates."""
    day = lambda name: F.date_add("first_date", F.col("_c")[name])
    return curves.select("*", F.posexplode("cycles").alias("_i", "_c")).select(
        *series.SERIES_KEYS, "location_id", (F.col("_i") + 1).alias("cycle"),
        day("start").alias("start_date"), day("peak").alias("peak_date"), day("end").alias("end_date"),
        F.get("smooth", F.col("_c")["peak"]).cast("double").alias("peak_value"))


def crop_calendar(curves: DataFrame) -> DataFrame:
    """How many locations grow, ripen, start, peak and end a crop on each day of each season.

    `curves` comes from `curves_with_cycles`.  A location's cycles don't overlap, so those
    that grow on a day are the starts up to it without the peaks up to it.
    """
    days = curves.select("season", "first_date", F.posexplode("smooth").alias("_i", "_v")).where("_v is not null").groupBy(
        "season", F.date_add("first_date", F.col("_i")).alias("obs_date")).agg(F.count(F.lit(1)).alias("n_locations"))
    kinds = ["start", "peak", "end"]
    marks = dated_cycles(curves).select("season", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_date").alias("obs_date")) for kind in kinds])).alias("_m"))
    counted = marks.groupBy("season", "_m.obs_date").agg(*[F.count_if(F.col("_m.kind") == kind).alias(f"n_{kind}s") for kind in kinds])
    so_far = Window.partitionBy("season").orderBy("obs_date")  # a season's few hundred days
    total = lambda kind: F.sum(f"n_{kind}s").over(so_far)
    return days.join(counted, ["season", "obs_date"], "left").fillna(0).select(
        "season", "obs_date", "n_locations", (total("start") - total("peak")).alias("n_growing"),
        (total("peak") - total("end")).alias("n_ripening"), *[f"n_{kind}s" for kind in kinds])
