"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoflow.sources.published import shared_folder


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to a new shared folder and read them from there.

    Spark then knows their size.  A checkpoint only keeps an estimate, which every
    join multiplies: after a dozen passes that number alone fills the driver's memory.
    """
    folder = shared_folder(rows.sparkSession, "stored")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of links (a, b) can reach: (node, component).

    Each pass gives a node, and the node that it is labelled with, the smallest label
    among its neighbours, and then the label of that label.  So groups join at their
    labels, and the number of passes grows with the logarithm of the longest chain.
    Labels are stored after each pass.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")))
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        told = F.array(F.struct("node", F.col("component").alias("old")), F.struct(F.col("component").alias("node"), F.lit(None).cast("long").alias("old")))
        met = labels.join(near, labels["node"] == near["a"]).select(F.least("component", "near").alias("least"), F.inline(told)).groupBy("node").agg(
            F.max("old").alias("old"), F.min("least").alias("component"))
        parents = met.select(F.col("node").alias("parent"), F.col("component").alias("above"))
        after = stored(met.join(parents, met["component"] == parents["parent"]).select(
            "node", "old", F.least("component", "above").alias("component")))
        labels = after.select("node", "component")
        if after.filter("old != component").isEmpty():
            return labels
