"""Gapless numbers within large groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered by one task, on average.
PART_ROWS = 50_000


def number_within(rows: DataFrame, group: str, keys: list[str], total: int, name: str) -> DataFrame:
    """Add `name`, which counts each group's rows from 0, and `<name>_of`, the group's size.

    Rows are dealt into parts by the hash of their keys; a part numbers its own
    rows, and counts on from the parts before it.  `keys` tell all rows apart.
    """
    parts = max(64, total // PART_ROWS)
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    dealt = rows.withColumn("_part", part).repartition("_part")
    inside = dealt.withColumn("_place", F.row_number().over(Window.partitionBy("_part", group).orderBy(*keys)) - 1)
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, part.alias("_part")).count().select(
        group, "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"), F.sum("count").over(whole).alias(f"{name}_of"))
    return inside.join(counts, ["_part", group]).withColumn(name, F.col("_place") + F.col("_before")).drop("_part", "_place", "_before")
