"""Groups near-duplicate documents: one-permutation hashing, bands and stars.

A document's shingles are hashed once; the smallest hash in each of `BINS` equal
ranges is its signature, and empty ranges borrow from a full one chosen by a
fixed random order (optimal densification).  Documents with equal shingle sets
are one node.  Nodes that agree on a band of the signature share a bucket.  In
each bucket only a star is compared: every member with the member that shares
most bands with others, which in a family of edited copies is the one nearest
the original.  Members that the centre does not link form smaller stars, for a few
rounds.  Stars only save comparisons: what they leave open is settled next.

A member can also be near one that the centre has taken along, and not near the
centre itself.  So in buckets that still hold several groups, the members outside of
the largest group are compared with all others, in blocks, and only links that join
groups are kept.  Buckets with the same members are compared once.  All links are
confirmed on the full sets.

Texts without words, and null texts, are linked with nothing.  A text of fewer
words than a shingle is one shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoflow.llm.graph import components, stored
from phenoflow.llm.words import SPACED, mix, split_words

SHINGLE = 5
BANDS, ROWS = 28, 5
BINS = BANDS * ROWS
#: Rounds of stars before the groups that are left are joined.
ROUNDS = 4
#: Rows of ids that one task handles between rounds.
TASK_ROWS = 20_000
#: Documents of a bucket that one task compares with as many others.
BLOCK = 1000
#: Ids that are sent to every task, at most; more of them are joined by a shuffle.
SENT_IDS = 1_000_000
_EDGES = np.array([i * 2**64 // BINS for i in range(1, BINS)], dtype=np.uint64)
#: Odd factors that tell a shingle's words, and a band's rows, by their place.
_PLACES = mix(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)
#: Every bin's order of donors.
_DONORS = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(99)).reshape(BINS, BINS), axis=1).T


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = split_words(texts, SPACED)
    h, first = words.hashes, words.first
    n = max(len(h) - size + 1, 0)
    rolled = mix(sum((h[i: i + n] * _PLACES[i] for i in range(size)), np.zeros(n, np.uint64)))
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(rolled[a: b - size + 1]))
        else:
            out.append(mix((h[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else h[:0])
    return out


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One bucket key for each band of each non-empty set."""
    marks = np.zeros((len(sets), BINS), np.uint64)
    full = np.zeros((len(sets), BINS), bool)
    for d, s in enumerate(sets):
        at = np.concatenate([[0], np.searchsorted(s, _EDGES), [len(s)]])
        full[d] = at[:-1] < at[1:]
        marks[d] = s[np.minimum(at[:-1], len(s) - 1)]
    source = np.where(full, np.arange(BINS), -1)
    for donors in _DONORS:
        empty = source < 0
        if not empty.any():
            break
        source = np.where(empty & full[:, donors], donors, source)
    marks = np.take_along_axis(marks, source, axis=1).reshape(len(sets), BANDS, ROWS)
    return mix((marks * _PLACES[:ROWS]).sum(axis=2) + _PLACES[:BANDS])


def _sign(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            sets = shingle_sets(part.column(1))
            some = [s for s in sets if len(s)]
            keys = iter(band_keys(some).view(np.int64)) if some else iter(())
            sums = [(int(s.sum().view(np.int64)), int(mix(s).sum().view(np.int64))) if len(s) else (0, 0) for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([a for a, _ in sums], pa.int64()), pa.array([b for _, b in sums], pa.int64()),
                pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                ["doc", "n", "h1", "h2", "bands"])


def _confirm(percent: int):
    def confirm(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                keep = []
                for a, b in zip(shingle_sets(part.column(2)), shingle_sets(part.column(3))):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(bool(both) and 100 * both >= percent * (len(a) + len(b) - both))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(keep, pa.bool_())], ["a", "b", "near"])

    return confirm


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of document ids, and whether their shingle sets are similar enough."""
    left, right = texts.select(F.col("doc").alias("a"), F.col("text").alias("ta")), texts.select(F.col("doc").alias("b"), F.col("text").alias("tb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "ta", "tb").mapInArrow(_confirm(percent), "a long, b long, near boolean")


def _stars(members: DataFrame, percent: int) -> DataFrame:
    """Each bucket's members against its most shared member, where sizes allow a link: (bucket, a, b)."""
    centre = members.groupBy("bucket").agg(F.max(F.struct("shared", -F.col("node"), "n")).alias("c"), F.count("*").alias("size")).filter("size > 1")
    centre = centre.select("bucket", (-F.col("c.col2")).alias("b"), F.col("c.n").alias("nb"))
    return members.join(centre, "bucket").filter("node != b").select(
        "bucket", F.col("node").alias("a"), "b",
        (100 * F.least("n", "nb") >= percent * F.greatest("n", "nb")).alias("possible"))


def _compare_groups(percent: int):
    """Reads the rows that meet in a task, sorted by meeting, and yields links that join groups of documents."""

    def links_of(rows: pa.Table):
        asks, group = rows["asks"].to_numpy(), rows["group"].to_numpy()
        nodes, sets = rows["node"].to_numpy(), shingle_sets(rows["text"].combine_chunks())
        others = np.flatnonzero(~asks)
        a, b = [], []
        if len(others) and asks.any():
            sizes = np.array([len(s) for s in sets])
            seen, tokens = np.unique(np.concatenate([sets[i] for i in others]), return_inverse=True)
            starts = np.cumsum(sizes[others]) - sizes[others]
            joined = {g: g for g in np.unique(group).tolist()}

            def top(g):
                while joined[g] != g:
                    g = joined[g]
                return g

            for i in np.flatnonzero(asks):
                at = np.minimum(np.searchsorted(seen, sets[i]), len(seen) - 1)
                held = np.zeros(len(seen), bool)
                held[at[seen[at] == sets[i]]] = True
                both = np.add.reduceat(held[tokens].astype(np.int64), starts)
                near = others[100 * both >= percent * (sizes[i] + sizes[others] - both)]
                for j, g in zip(near, group[near].tolist()):
                    if top(g) != top(int(group[i])):
                        joined[top(g)] = top(int(group[i]))
                        a.append(nodes[i])
                        b.append(nodes[j])
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b)], ["a", "b"])

    def compare(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            meeting = np.stack([rows[c].to_numpy() for c in ("bucket", "asked", "part")])
            ends = np.flatnonzero((meeting[:, 1:] != meeting[:, :-1]).any(axis=0)) + 1
            for low, high in zip(np.concatenate([[0], ends[:-1]]).astype(int), ends):
                yield links_of(rows.slice(low, high - low))
            held = rows.slice(ends[-1]) if len(ends) else rows
        if held is not None and len(held):
            yield links_of(held)

    return compare


def _between_groups(members: DataFrame, groups: DataFrame | None, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join groups of documents among members of buckets with several groups.

    Those outside of a bucket's largest group are compared with all others of the
    bucket, in blocks: a text goes to a task once for each block, not for each pair,
    and only links that join two groups come back.
    """
    grouped = members.filter("size > 2").select("bucket", "node")  # the stars have compared all pairs of two
    if groups is None:
        grouped = grouped.withColumn("group", F.col("node"))
    else:
        grouped = grouped.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("group"))
    counts = grouped.groupBy("bucket", "group").agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("mark"))
    several = counts.groupBy("bucket").agg(
        F.max(F.struct("count", "group")).alias("most"), F.sum("count").alias("all"), F.bit_xor("mark").alias("mark")).filter(F.col("most.count") < F.col("all"))
    once = several.groupBy("mark", "all").agg(F.min_by(F.struct("bucket", "most"), "bucket").alias("first"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    plan = once.select("first.bucket", F.col("first.most.group").alias("largest"), blocks(F.col("all") - F.col("first.most.count")).alias("asked_of"), blocks(F.col("all")).alias("parts"))
    placed = stored(grouped.join(plan, "bucket").withColumn("at", F.xxhash64("node")))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    asking = placed.filter("group != largest").select(
        "bucket", F.pmod("at", "asked_of").cast("int").alias("asked"), every(F.col("parts")).alias("part"), "node", "group", F.lit(True).alias("asks"))
    others = placed.select("bucket", every(F.col("asked_of")).alias("asked"), F.pmod("at", "parts").cast("int").alias("part"), "node", "group", F.lit(False).alias("asks"))
    meeting = ["bucket", "asked", "part"]
    rows = asking.union(others).join(texts.withColumnRenamed("doc", "node"), "node").select(*meeting, "node", "group", "asks", "text")
    return rows.repartition(*meeting).sortWithinPartitions(*meeting).mapInArrow(_compare_groups(percent), "a long, b long")


def _sent_if_few(ids: DataFrame) -> DataFrame:
    """Ids to join with documents; up to `SENT_IDS` go to every task, so that no text has to move."""
    ids = stored(ids)
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, n_shingles, component_id).

    `component_id` is the smallest id among all documents reachable over links
    of at least `percent` hundredths Jaccard similarity, the document included.
    """
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = stored(source.mapInArrow(_sign, "doc long, n long, h1 long, h2 long, bands array<long>"))
    nodes = signed.filter("n > 0").groupBy("h1", "h2").agg(F.min("doc").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    spread = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    members = stored(spread.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).filter("size > 1"))
    shared = members.groupBy("node").agg(F.sum("size").alias("shared"))
    open_ = stored(members.select("bucket", "node", "n").join(shared, "node"))
    texts = stored(source.join(_sent_if_few(open_.select(F.col("node").alias("doc")).distinct()), "doc", "left_semi"))
    few = 1 + open_.count() // TASK_ROWS  # the tables of a round are small, and so are their numbers of files
    tried = None
    for _ in range(ROUNDS):
        stars = stored(_stars(open_, percent).coalesce(few))
        pairs = stars.filter("possible").select("a", "b").distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        found = stored(_confirmed(pairs, texts, percent).coalesce(few))
        tried = found if tried is None else tried.union(found)
        if found.filter("near").isEmpty():
            break
        rest = stars.join(tried.filter("near"), ["a", "b"], "left_anti").select("bucket", F.col("a").alias("node"))
        open_ = stored(open_.join(rest, ["bucket", "node"], "left_semi").coalesce(few))
    links = tried.filter("near").select("a", "b")
    groups = None if links.isEmpty() else components(links)
    late = stored(_between_groups(members, groups, texts, percent))
    if not late.isEmpty():
        groups = _merge_groups(groups, late)
    out = signed.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), "h1", "h2")
    representatives = nodes.select("h1", "h2", "node")
    if groups is not None:
        representatives = representatives.join(groups, "node", "left").select("h1", "h2", F.coalesce("component", "node").alias("node"))
    return out.join(representatives, ["h1", "h2"], "left").select(key, "n_shingles", F.coalesce("node", key).alias("component_id"))


def _merge_groups(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """Groups (node, component) after further links between their members, of which there are few."""
    if groups is None:
        return components(links)
    group = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
    between = links.join(group("a"), "a", "left").join(group("b"), "b", "left").select(
        F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")).filter("a != b")
    merged = components(between).withColumnRenamed("component", "above")
    alone = merged.select("node", F.col("node").alias("component")).join(groups, "node", "left_anti")
    return groups.union(alone).join(merged.withColumnRenamed("node", "component"), "component", "left").select(
        "node", F.coalesce("above", "component").alias("component"))


def keep_first(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without all but the first of each group of near duplicates."""
    later = near_duplicates(docs, percent, key, text).filter(F.col(key) != F.col("component_id")).select(F.col(key).alias("_later"))
    return docs.join(_sent_if_few(later), F.col(key) == F.col("_later"), "left_anti")
