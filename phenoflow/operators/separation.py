"""How well separated the clusters of a run are, and their most typical members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_quality(distances: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, mean silhouette and representative of every cluster; noise is left out.

    `distances` holds each unordered pair (run_id, a, b, distance) once.  A member's
    silhouette compares its mean distance to its own cluster with that to the nearest
    other one; it is 0 where there is nothing to compare with.  The representative has
    the smallest mean distance to its cluster, to 9 decimals; the lowest number wins ties.
    """
    members = labels.where("cluster_id >= 0").select("run_id", "location_no", "location_id", "cluster_id")
    cluster_of = lambda end: members.select("run_id", F.col("location_no").alias(end), F.col("cluster_id").alias(f"_{end}"))
    pairs = distances.join(cluster_of("a"), ["run_id", "a"]).join(cluster_of("b"), ["run_id", "b"])
    both = F.array(*[F.struct(F.col(x).alias("location_no"), F.col(f"_{y}").alias("other")) for x, y in ("ab", "ba")])
    means = (
        pairs.select("run_id", "distance", F.explode(both).alias("_e"))
        .groupBy("run_id", "_e.location_no", "_e.other").agg(F.avg("distance").alias("mean")))
    own = F.col("other") == F.col("cluster_id")
    compared = members.join(means, ["run_id", "location_no"], "left").groupBy("run_id", "cluster_id", "location_no", "location_id").agg(
        F.min(F.when(own, F.col("mean"))).alias("inside"), F.min(F.when(~own, F.col("mean"))).alias("outside"))
    larger = F.greatest("inside", "outside")
    silhouette = F.when(F.col("inside").isNull() | F.col("outside").isNull() | (larger == 0), 0.0).otherwise((F.col("outside") - F.col("inside")) / larger)
    typical = F.min_by(F.struct("location_no", "location_id"), F.struct(F.round(F.coalesce("inside", F.lit(0.0)), 9), "location_no"))
    return compared.groupBy("run_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_locations"), F.avg(silhouette).alias("silhouette"), typical.alias("_t")).select(
        "run_id", "cluster_id", "n_locations", "silhouette",
        F.col("_t.location_no").alias("representative_no"), F.col("_t.location_id").alias("representative_id"))
