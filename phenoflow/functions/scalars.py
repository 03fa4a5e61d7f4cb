"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid cells are found by rounding coordinates to this many decimals.
GRID_DECIMALS = 5

# Cluster labels that are not clusters.
NOISE = -1
UNSELECTED = -2


def location_id(location_no: Column) -> Column:
    """'LOC_' and the number zero-padded to at least four digits, never truncated."""
    return F.format_string("LOC_%04d", location_no)


def round_half_even(x: Column, decimals: int = GRID_DECIMALS) -> Column:
    """Round to `decimals` places, half to even, as rint(x * 10^d) / 10^d.

    Spark's `round` and `bround` work on the decimal value and disagree with
    binary rounding on half-way inputs, so the scaled `rint` is used instead.
    """
    scale = float(10 ** decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def status_label(cluster_id: Column) -> Column:
    """'Unselected' for -2, 'Noise' for -1 and 'Cluster k' for k >= 0."""
    return (
        F.when(cluster_id == F.lit(UNSELECTED), F.lit("Unselected"))
        .when(cluster_id == F.lit(NOISE), F.lit("Noise"))
        .otherwise(F.concat(F.lit("Cluster "), cluster_id.cast("string")))
    )


def cluster_number(status: Column) -> Column:
    """Integer k of a 'Cluster k' status, NULL for any other text."""
    return F.when(
        status.startswith("Cluster "),
        F.regexp_extract(status, r"^Cluster (\d+)$", 1).cast("int"),
    )


def thousands(n: Column) -> Column:
    """Integer with comma thousands separators, as '1,234'."""
    return F.format_number(n.cast("long"), 0)


def megabytes_text(mb: Column) -> Column:
    """'~' and the size with one decimal and ' MB', as '~0.1 MB'."""
    return F.format_string("~%.1f MB", mb)


def normalized_action(action: Column) -> Column:
    """Action words compared in lower case without surrounding white space."""
    return F.lower(F.trim(action))


def ids_json(ids: Column) -> Column:
    """JSON array text of an array of strings, without spaces."""
    return F.to_json(ids)
