"""Extends clusters from the series that were clustered to all others, by the nearest cluster curve."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoflow.functions import dtw

#: Series that one task compares with the curves at once.
SERIES_PER_TASK = 2000

_FOUND = [("run_id", pa.int64()), ("location_no", pa.int64()), ("cluster_id", pa.int32()), ("distance", pa.float64())]


def cluster_curves(profile: DataFrame) -> DataFrame:
    """Each cluster's daily means in date order, days without one left out: (run_id, cluster_id, curve)."""
    return profile.filter("mean is not null").groupBy("run_id", "cluster_id").agg(
        F.sort_array(F.collect_list(F.struct("obs_date", "mean")))["mean"].alias("curve"))


def _classify(key, series: pa.Table, curves: pa.Table) -> pa.Table:
    out = {name: [] for name, _ in _FOUND}
    if len(series):
        values = [np.asarray(v.values, np.float64) for v in series["curve"]]
        locations, runs = series["location_no"].to_numpy(), curves["run_id"].to_numpy()
        for run in np.unique(runs):
            own = curves.filter(pa.array(runs == run)).sort_by("cluster_id")
            nearest, distance, _ = dtw.nearest_curves(values, [np.asarray(v.values, np.float64) for v in own["curve"]])
            for name, column in zip(out, (np.full(len(values), run), locations, own["cluster_id"].to_numpy()[nearest], distance)):
                out[name].append(column)
    return pa.table({name: pa.array(np.concatenate(out[name]) if out[name] else [], kind) for name, kind in _FOUND})


def classify_series(series: DataFrame, curves: DataFrame, keys: list[str]) -> DataFrame:
    """The nearest cluster of every series in each run with its keys: (run_id, location_no, cluster_id, distance).

    `series` has (keys, location_no, curve) and `curves` (keys, run_id, cluster_id,
    curve).  Distances are those of dynamic time warping; the lowest cluster wins
    ties.  Series are dealt to as many tasks as they need, whatever their keys, and
    the few curves go to each of these.
    """
    parts = 1 + series.count() // SERIES_PER_TASK
    dealt = series.withColumn("_part", F.pmod(F.xxhash64("location_no"), F.lit(parts)))
    copied = curves.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    schema = "run_id long, location_no long, cluster_id int, distance double"
    return dealt.groupBy(*keys, "_part").cogroup(copied.groupBy(*keys, "_part")).applyInArrow(_classify, schema)
