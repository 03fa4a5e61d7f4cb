"""Density clustering of a run's series from their distances (HDBSCAN).

Core distances and mutual reachability are joins and ranked windows over the
edge table.  The minimum spanning tree is found by filtering: each round
splits a run's edges into groups of bounded size, keeps each group's
spanning forest (exact, since a dropped edge is the heaviest on a cycle) and
repeats until one group per run remains.  The final hierarchy pass sees only
the n - 1 tree edges of a run.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoflow.functions import hdbscan
from phenoflow.operators.distance import both_directions

# Most edges one task reduces to a spanning forest in a filtering round.
EDGES_PER_GROUP = 400_000


def core_distances(distances: DataFrame, sizes: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Per run and series: distance to its k-th nearest other series, k = min(min_samples, n - 1).

    `sizes` gives n per key.  Each series keeps as many nearest others as the
    runs ask for at most (a literal rank bound, so Spark trims partially before
    the shuffle), then each run picks its own k-th.
    """
    most = runs.agg(F.max("min_samples")).first()[0] or 0
    ranked = both_directions(distances, keys).withColumn(
        "_rank", F.row_number().over(
            Window.partitionBy(*keys, "location_no").orderBy("distance", "other_no")))
    nearest = ranked.where(F.col("_rank") <= most)
    wanted = runs.join(sizes, keys).withColumn(
        "_k", F.least(F.col("min_samples"), F.col("n_series") - 1))
    return nearest.join(wanted, keys).where(F.col("_rank") == F.col("_k")).select(
        "run_id", "location_no", F.col("distance").alias("core"))


def mutual_reachability(distances: DataFrame, cores: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Per run and pair a < b: mr = max(core(a), core(b), distance); a missing core fails."""
    per_run = distances.join(runs.select("run_id", *keys), keys)
    ca = cores.select("run_id", F.col("location_no").alias("a"), F.col("core").alias("_ca"))
    cb = cores.select("run_id", F.col("location_no").alias("b"), F.col("core").alias("_cb"))
    joined = per_run.join(ca, ["run_id", "a"], "left").join(cb, ["run_id", "b"], "left")
    mr = F.when(
        F.col("_ca").isNull() | F.col("_cb").isNull(),
        F.raise_error(F.lit("missing core distance")).cast("double"),
    ).otherwise(F.greatest("_ca", "_cb", "distance"))
    return joined.select("run_id", "a", "b", "distance", mr.alias("mr"))


_EDGE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("a", T.LongType()),
    T.StructField("b", T.LongType()),
    T.StructField("mr", T.DoubleType()),
])


def _forest(pdf: pd.DataFrame) -> pd.DataFrame:
    keep = hdbscan.spanning_forest(pdf["a"].to_numpy(), pdf["b"].to_numpy(), pdf["mr"].to_numpy())
    return pdf.iloc[keep][["run_id", "a", "b", "mr"]]


def spanning_tree(mr: DataFrame, materialize=None, edges_per_group: int = EDGES_PER_GROUP) -> DataFrame:
    """Minimum spanning tree of each run's mutual reachability graph, ties by (mr, a, b).

    Rounds continue while some run has more edges than one group holds; a round
    that drops no edge doubles the group size.  The driver only reads per-run
    edge counts.  `materialize` (for example a
    checkpoint) cuts the lineage between rounds.
    """
    edges = mr.select("run_id", "a", "b", "mr")
    before = math.inf
    while True:
        counts = edges.groupBy("run_id").agg(F.count(F.lit(1)).alias("_e")).collect()
        total = sum(r["_e"] for r in counts)
        if total >= before:
            edges_per_group *= 2
        before = total
        groups = {r["run_id"]: max(1, math.ceil(r["_e"] / edges_per_group)) for r in counts}
        if all(g == 1 for g in groups.values()):
            break
        split = edges.sparkSession.createDataFrame(
            [(k, v) for k, v in groups.items()], "run_id long, _groups int")
        grouped = edges.join(F.broadcast(split), "run_id").withColumn(
            "_g", F.pmod(F.xxhash64("a", "b"), F.col("_groups")))
        edges = grouped.groupBy("run_id", "_g").applyInPandas(_forest, _EDGE_SCHEMA)
        if materialize is not None:
            edges = materialize(edges)
    return edges.groupBy("run_id").applyInPandas(_forest, _EDGE_SCHEMA)


_LABEL_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("location_no", T.LongType()),
    T.StructField("cluster_id", T.IntegerType()),
])


def _label_run(pdf: pd.DataFrame) -> pd.DataFrame:
    nodes = pd.unique(pd.concat([pdf["a"], pdf["b"]]))
    labels = hdbscan.cluster_labels(
        nodes, pdf["a"].to_numpy(), pdf["b"].to_numpy(), pdf["mr"].to_numpy(),
        int(pdf["min_cluster_size"].iloc[0]), float(pdf["epsilon"].iloc[0]))
    return pd.DataFrame({
        "run_id": pdf["run_id"].iloc[0],
        "location_no": list(labels.keys()),
        "cluster_id": list(labels.values()),
    }).astype({"run_id": "int64", "location_no": "int64", "cluster_id": "int32"})


def hdbscan_labels(tree: DataFrame, series: DataFrame, runs: DataFrame) -> DataFrame:
    """Cluster label of each run's series: numbered clusters, -1 for noise.

    `series` lists (run_id, location_no, location_id); series of runs without
    tree edges (fewer than two series) are noise.
    """
    params = runs.select("run_id", "min_cluster_size", "epsilon")
    labelled = tree.join(params, "run_id").groupBy("run_id").applyInPandas(_label_run, _LABEL_SCHEMA)
    return series.join(labelled, ["run_id", "location_no"], "left").select(
        "run_id", "location_no", "location_id",
        F.coalesce(F.col("cluster_id"), F.lit(-1)).cast("int").alias("cluster_id"))


_SWEEP_SCHEMA = "run_id long, min_cluster_size int, epsilon double, n_clusters long, n_noise long"


def sweep_settings(tree: DataFrame, cluster_sizes: list[int], epsilons: list[float]) -> DataFrame:
    """Clusters and noise of each run under every pair of settings, from its spanning tree alone."""
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = pd.unique(pd.concat([pdf["a"], pdf["b"]]))
        found = hdbscan.sweep_counts(nodes, pdf["a"].to_numpy(), pdf["b"].to_numpy(), pdf["mr"].to_numpy(), cluster_sizes, epsilons)
        counts = pd.DataFrame(found, columns=["min_cluster_size", "epsilon", "n_clusters", "n_noise"])
        counts.insert(0, "run_id", pdf["run_id"].iloc[0])
        return counts

    return tree.groupBy("run_id").applyInPandas(count, _SWEEP_SCHEMA)
