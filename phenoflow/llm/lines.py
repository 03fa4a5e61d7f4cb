"""Drops lines that a site repeats on many of its pages.

Within a host, the number of different pages that contain a line is divided by
the number of different pages of the host; lines above a ratio are boilerplate, if
at least `LEAST_PAGES` pages hold them.  Equal pages count once.  A page that would
lose most of its text is left as it is: its lines are common because edited copies
of the page are, and not because they are boilerplate.  The few boilerplate lines of
a host, at most its mean number of lines a page divided by the ratio, then travel to
the host's pages as one array of hashes.

A host can hold a large share of all pages.  Tables with one row for each host
are rebalanced before they are joined: both sides of the join then have their own
shuffle, which lets Spark split the pages of a large host over many tasks.

Pages without a host form a host of their own; a null text stays null; blank
lines are kept.  Repeated rows count once and are all cleaned.  A column named
`n_dropped_lines` is replaced; others are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATIO = 0.05
LEAST_PAGES = 6
#: A page keeps all its lines if it would lose more than this share of its text.
MOST_DROPPED = 0.8


def _line_hashes(lines: Column) -> Column:
    return F.transform(lines, lambda x: F.xxhash64(x))


def boilerplate(pages: DataFrame, host: str, text: str, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per host, the hashes of the lines found on more than `ratio` of its pages: (host, dropped)."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    texts = pages.filter(F.col(text).isNotNull()).select(
        F.coalesce(F.col(host), F.lit("")).alias("_host"), F.xxhash64(text).alias("page"),
        F.array_distinct(_line_hashes(lines)).alias("lines")).dropDuplicates(["_host", "page"])
    totals = texts.groupBy("_host").agg(F.count("*").alias("pages"))
    counts = texts.select("_host", F.explode("lines").alias("line")).groupBy("_host", "line").agg(
        F.count("*").alias("found")).filter(F.col("found") >= least_pages)
    return (
        counts.join(totals.hint("rebalance"), "_host")
        .filter(F.col("found") > ratio * F.col("pages"))
        .groupBy("_host").agg(F.collect_list("line").alias("_dropped")))


def drop_boilerplate(pages: DataFrame, host: str = "host", text: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES,
                     most_dropped: float = MOST_DROPPED) -> DataFrame:
    """The pages with boilerplate lines taken out of `text`, and `n_dropped_lines`."""
    found = boilerplate(pages, host, text, ratio, least_pages)
    joined = pages.withColumn("_host", F.coalesce(F.col(host), F.lit(""))).join(found.hint("rebalance"), "_host", "left")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(F.col("_dropped"), F.xxhash64(x)))
    left = F.array_join("_kept", "\n")
    touched = F.col("_dropped").isNotNull() & F.col(text).isNotNull()
    cleaned = F.col("_kept").isNotNull() & (F.length(left) >= (1 - most_dropped) * F.length(text))
    return (
        joined.withColumn("_kept", F.when(touched, kept))
        .withColumn("n_dropped_lines", F.when(cleaned, F.size(lines) - F.size("_kept")).otherwise(0).cast("long"))
        .withColumn(text, F.when(F.col("n_dropped_lines") > 0, left).otherwise(F.col(text)))
        .select(*[c for c in pages.columns if c != "n_dropped_lines"], "n_dropped_lines"))


def page_text(html: str) -> Column:
    """The text of a web page: scripts, styles, comments and tags taken out, a line for each block."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, r"(?i)</?(p|div|li|ul|ol|tr|table|h[1-6]|br|nav|header|footer|section|article|title|head|body|html)\b[^>]*>", "\n")
    return F.regexp_replace(F.regexp_replace(text, r"<[^>]+>", ""), r"[ \t\r]*\n\s*", "\n")
