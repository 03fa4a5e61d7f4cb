"""Aligned series of a selection and their all-pairs DTW distances.

A distance computation is keyed by what decides its input: the session's
selection and the smoothing window and order.  Requests that differ only in
density parameters share it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoflow.functions import dtw
from phenoflow.functions.scalars import megabytes_text, thousands

# Series per block.  A block pair carries two blocks of series to one task
# and yields up to BLOCK^2 distances; 32 keeps a task's NumPy arrays near
# 5 MB for year-long series and gives many block pairs to balance tasks.
BLOCK = 32


def align_series(smoothed: DataFrame, keys: list[str]) -> DataFrame:
    """One array per location on its key's common calendar (pivot_series).

    `smoothed` has keys, location_no, location_id, obs_date, value_smooth.
    Locations whose smoothed values are all null are left out.  The calendar
    is the sorted set of remaining dates of the key; a location covers a
    contiguous run of days, which maps to a contiguous run of calendar
    positions, so its array is nulls, its values in date order, nulls.
    """
    live = smoothed.join(
        smoothed.groupBy(*keys, "location_no").agg(F.count("value_smooth").alias("_nv"))
        .where(F.col("_nv") > 0).drop("_nv"),
        [*keys, "location_no"], "left_semi")
    calendar = live.select(*keys, "obs_date").distinct().withColumn(
        "_pos", (F.row_number().over(Window.partitionBy(*keys).orderBy("obs_date")) - 1).cast("int"))
    sizes = calendar.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_dates"))
    per_loc = live.groupBy(*keys, "location_no", "location_id").agg(
        F.min("obs_date").alias("_d0"),
        F.sort_array(F.collect_list(F.struct("obs_date", "value_smooth"))).alias("_pts"))
    starts = calendar.select(*keys, F.col("obs_date").alias("_d0"), F.col("_pos").alias("_p0"))
    placed = per_loc.join(starts, [*keys, "_d0"]).join(sizes, keys)
    null_f = F.lit(None).cast("float")
    vals = F.col("_pts")["value_smooth"]
    series = F.concat(
        F.array_repeat(null_f, F.col("_p0")),
        vals,
        F.array_repeat(null_f, F.col("n_dates") - F.col("_p0") - F.size(vals)),
    )
    return placed.select(*keys, "location_no", "location_id", "n_dates", series.alias("series"))


def fill_edges(series: Column) -> Column:
    """Nulls take the nearest earlier value; leading nulls the nearest later one."""
    def forward(arr):
        start = F.struct(F.array().cast("array<float>").alias("out"), F.lit(None).cast("float").alias("last"))
        return F.aggregate(
            arr, start,
            lambda acc, v: F.struct(
                F.array_append(acc["out"], F.coalesce(v, acc["last"])).alias("out"),
                F.coalesce(v, acc["last"]).alias("last")),
            lambda acc: acc["out"],
        )
    return F.reverse(forward(F.reverse(forward(series))))


def edge_fill(aligned: DataFrame) -> DataFrame:
    """Aligned series with holes filled forward, then backward at the start."""
    return aligned.withColumn("series", fill_edges(F.col("series")))


def dtw_workload(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Size of a distance computation before it runs: n, T, matrix and cost cells."""
    per = rows.groupBy(*keys).agg(
        F.count_distinct("location_no").alias("n_locations"),
        F.count_distinct("obs_date").alias("n_dates"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    n = F.col("n_locations")
    n_pairs = (n * (n - 1) / 2).cast("long")
    size_mb = n.cast("double") * n.cast("double") * F.lit(8.0) / F.lit(1e6)
    return per.select(
        *keys, "n_locations", "n_dates", "first_date", "last_date",
        F.format_string("%d × %d", n, n).alias("matrix_shape"),
        size_mb.alias("size_mb"),
        n_pairs.alias("n_pairs"),
        (n_pairs * F.col("n_dates") * F.col("n_dates")).alias("dtw_cells"),
        thousands(n).alias("locations_text"),
        megabytes_text(size_mb).alias("size_text"),
    )


def _blocks(filled: DataFrame, keys: list[str]) -> DataFrame:
    numbered = filled.withColumn(
        "_idx", F.row_number().over(Window.partitionBy(*keys).orderBy("location_no")) - 1)
    return numbered.groupBy(*keys, F.floor(F.col("_idx") / BLOCK).alias("_blk")).agg(
        F.sort_array(F.collect_list(F.struct("location_no", "series"))).alias("_m"))


def block_pairs(filled: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of series blocks (i <= j) of each key: the units of distance work.

    Joining blocks rather than series sends each series to n / BLOCK tasks
    instead of n.  The pairs are spread by an explicit round-robin
    repartition: adaptive execution would otherwise merge these few small
    but expensive rows into one task.
    """
    blocks = _blocks(filled, keys)
    left = blocks.select(*keys, F.col("_blk").alias("_b1"), F.col("_m")["location_no"].alias("_ids1"),
                         F.col("_m")["series"].alias("_s1"))
    right = blocks.select(*keys, F.col("_blk").alias("_b2"), F.col("_m")["location_no"].alias("_ids2"),
                          F.col("_m")["series"].alias("_s2"))
    spark = filled.sparkSession
    parts = max(4 * spark.sparkContext.defaultParallelism, 1)
    return left.join(right, keys).where(F.col("_b1") <= F.col("_b2")).repartition(parts)


def _block_rows(ids, series):
    flat = series.flatten()
    t = (len(flat) // len(series)) if len(series) else 0
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64)
    return ids.to_numpy(zero_copy_only=False), values.reshape(len(series), t)


def _distance_batches(batches, keys):
    for batch in batches:
        cols = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        out_keys = {k: [] for k in keys}
        out_a, out_b, out_d = [], [], []
        for r in range(batch.num_rows):
            ids1, x1 = _block_rows(cols["_ids1"][r].values, cols["_s1"][r].values)
            ids2, x2 = _block_rows(cols["_ids2"][r].values, cols["_s2"][r].values)
            if cols["_b1"][r].as_py() == cols["_b2"][r].as_py():
                i, j = np.triu_indices(len(ids1), k=1)
            else:
                i, j = np.meshgrid(np.arange(len(ids1)), np.arange(len(ids2)), indexing="ij")
                i, j = i.ravel(), j.ravel()
            if len(i) == 0:
                continue
            d = dtw.dtw_many(x1[i], x2[j])
            a, b = ids1[i], ids2[j]
            out_a.append(np.minimum(a, b))
            out_b.append(np.maximum(a, b))
            out_d.append(d)
            for k in keys:
                out_keys[k].append(np.repeat(np.array([cols[k][r].as_py()], dtype=object), len(i)))
        if not out_a:
            continue
        arrays = [pa.array(np.concatenate(out_keys[k]).tolist(), type=batch.schema.field(k).type) for k in keys]
        arrays += [pa.array(np.concatenate(out_a), pa.int64()), pa.array(np.concatenate(out_b), pa.int64()),
                   pa.array(np.concatenate(out_d), pa.float64())]
        yield pa.RecordBatch.from_arrays(arrays, names=[*keys, "a", "b", "distance"])


def dtw_distances(filled: DataFrame, keys: list[str]) -> DataFrame:
    """DTW distance of every pair a < b (location_no) of each key's filled series."""
    pairs = block_pairs(filled, keys)
    schema = T.StructType(
        [pairs.schema[k] for k in keys]
        + [T.StructField("a", T.LongType()), T.StructField("b", T.LongType()),
           T.StructField("distance", T.DoubleType())])
    return pairs.mapInArrow(lambda it: _distance_batches(it, keys), schema)


def series_pairs(filled: DataFrame, keys: list[str]) -> DataFrame:
    """Every unordered pair a < b of each key's series, with the common length."""
    ids = filled.select(*keys, "location_no", "n_dates")
    left = ids.select(*keys, F.col("location_no").alias("a"), "n_dates")
    right = ids.select(*keys, F.col("location_no").alias("b"))
    return left.join(right, keys).where(F.col("a") < F.col("b")).select(*keys, "a", "b", "n_dates")


def both_directions(distances: DataFrame, keys: list[str]) -> DataFrame:
    """Each pair as two rows: (location_no, other_no, distance)."""
    fwd = distances.select(*keys, F.col("a").alias("location_no"), F.col("b").alias("other_no"), "distance")
    bwd = distances.select(*keys, F.col("b").alias("location_no"), F.col("a").alias("other_no"), "distance")
    return fwd.unionByName(bwd)


def nearest_series(distances: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """Each series' k nearest others, ranked by distance then location_no.

    The rank filter has a literal bound, so Spark keeps a partial top-k per
    series before the shuffle instead of moving every distance.
    """
    ranked = both_directions(distances, keys).withColumn(
        "rank", F.row_number().over(
            Window.partitionBy(*keys, "location_no").orderBy("distance", "other_no")))
    return ranked.where(F.col("rank") <= k).select(
        *keys, "location_no", F.col("rank").cast("int").alias("rank"),
        F.col("other_no").alias("neighbour_no"), "distance")
