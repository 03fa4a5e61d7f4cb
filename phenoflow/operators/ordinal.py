"""Dense 0-based numbering of a large table in a global sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bands per unit of the first sort column; with degrees of latitude, about 20 m each.
BANDS_PER_UNIT = 5000


def global_ordinal(df: DataFrame, order_cols: Sequence[str], name: str) -> DataFrame:
    """Add `name`, the 0-based position of each row in ascending `order_cols` order.

    The columns must identify a row, and the first must be a number.  Rows are
    numbered inside bands of the first column, and each band counts on from the
    rows of the bands before it.  A band follows from the row's own values, so
    the numbers do not depend on partitioning, sampling or retries.
    """
    band = F.floor(F.col(order_cols[0]) * BANDS_PER_UNIT)
    banded = df.withColumn("_band", band)
    earlier = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    before = df.groupBy(band.alias("_band")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_band", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_band").orderBy(*order_cols)) - 1
    return (
        banded.withColumn("_inside", inside).join(before, "_band")
        .withColumn(name, (F.col("_before") + F.col("_inside")).cast("long"))
        .drop("_band", "_inside", "_before")
    )
