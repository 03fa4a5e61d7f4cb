"""Spreads documents over shards of near equal size, equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, each
go to the least-loaded shard, found with a heap.  Groups larger than a set part
of a shard are scheduled one by one; there can only be so many of them.  All
smaller groups are first gathered by hash into a fixed number of bundles, which
are scheduled like groups.  So the heap sees a bounded list, whatever the number
of documents, and documents find their shard through two small broadcast tables.

A null text counts as an empty one.  A group larger than a fair share stays
whole and fills a shard of its own; the other shards share the rest evenly.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoflow.llm.numbering import number_within

#: Groups above 1/PARTS of a fair shard are scheduled alone; bundles per shard.
PARTS = 64
ROW_BYTES = 16


def schedule(sizes: list[tuple[object, int]], n_shards: int) -> dict[object, int]:
    """Largest first, each item to the least-loaded shard; ties go to the lower key and shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for key, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, n_shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its id, size, text checksum, shard, and place in the shard.

    `slot` numbers a shard's documents from 0 without gaps.
    """
    spark = docs.sparkSession
    utf8 = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    sized = docs.select(
        F.col(key),
        (F.octet_length(utf8) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(utf8).alias("text_crc32"),
        F.xxhash64(utf8).alias("group"))
    bundles = PARTS * n_shards
    groups = sized.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    groups = groups.withColumn("bundle", F.pmod("group", F.lit(bundles)).cast("int")).checkpoint()
    total, rows = groups.agg(F.sum("size"), F.sum("rows")).first()
    least = (total or 0) / bundles
    alone = groups.filter(F.col("size") > least).select("group", "size").collect()  # fewer than `bundles`
    gathered = groups.filter(F.col("size") <= least).groupBy("bundle").agg(F.sum("size").alias("size")).collect()
    placed = schedule([((0, r["group"]), r["size"]) for r in alone] + [((1, r["bundle"]), r["size"]) for r in gathered], n_shards)
    own = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == 0], "group long, own int")
    shared = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == 1], "bundle int, shared int")
    sharded = (
        sized.withColumn("bundle", F.pmod("group", F.lit(bundles)).cast("int"))
        .join(F.broadcast(own), "group", "left").join(F.broadcast(shared), "bundle", "left")
        .select(key, "size", "text_crc32", F.coalesce("own", "shared").alias("shard")))
    return number_within(sharded, "shard", [key], rows or 0, "slot").drop("slot_of")
