"""Links documents by 64-bit fingerprints (SimHash) that differ in a few bits.

A fingerprint's bit is 1 if it is set in over half of the hashes of the text's
shingles.  To find fingerprints that differ in at most `distance` bits, the 64
bits are cut into so few segments that one of them holds at most one of the
differing bits.  Each segment is indexed once for each of its bits, with that
bit left out: two segments that differ in one bit agree where that bit is left
out.  Fingerprints that share such a variant meet in a bucket.

Only distinct fingerprints are indexed, so copies cost nothing.  A bucket of two
is settled by comparing both.  In larger ones a search spreads from one
fingerprint to all in reach, and gives just enough links to connect them, never
all pairs.  A bucket too large for one task is cut into blocks, every two of
which meet in a task of their own; no link is lost.

Null texts and texts without words have the fingerprint zero and are linked like
any other.  A text of fewer words than a shingle is one shingle.  Repeated rows
are kept, each with its group; only the key and text columns are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoflow.llm.graph import components

SHINGLE = 4
SEED = 42
DISTANCE = 4
#: Fingerprints of a bucket that one task takes at once, twice over.
BLOCK = 4096
#: Bytes of text that are split into words at once.
TEXT_BLOCK = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The XXH64 hashes of a text's shingles, repeats included, in blocks."""
    carried, at, any_full = [], 0, False
    while at < len(text):
        cut = _SPACE.search(text, at + TEXT_BLOCK)
        end = cut.start() if cut else len(text)
        words = carried + text[at:end].lower().split()
        at = end
        if len(words) >= size:
            any_full = True
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.concatenate([[0], ends[: len(words) - size]]).tolist()
            stops = (ends[size - 1:] - 1).tolist()
            yield np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(starts))
        carried = words[max(len(words) - size + 1, 0):]
    if carried and not any_full:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), SEED)], np.uint64)


def fingerprint(text: bytes | None) -> int:
    """The text's fingerprint as an unsigned number; zero without words."""
    total, ones = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(text or b""):
        for at in range(0, len(hashes), 1 << 16):
            part = hashes[at: at + (1 << 16)]
            total += len(part)
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0]) if total else 0


def _sign(batches):
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        prints = np.fromiter((fingerprint(t.as_py()) for t in texts), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc", "print"])


def variant_masks(distance: int = DISTANCE) -> list[int]:
    """One mask for each bit: the other bits of its segment, as signed 64-bit numbers."""
    parts = distance // 2 + 1  # the fewest for which one holds at most one of the differing bits
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        segment = (1 << high) - (1 << low)
        masks += [segment & ~(1 << bit) for bit in range(low, high)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: np.ndarray, distance: int = DISTANCE) -> list[tuple[int, int]]:
    """Links that connect whatever links of at most `distance` bits connect, as few as possible.

    Each fingerprint reached is compared once with those not reached yet, so a
    dense family costs little more than one comparison for each member.
    """
    links, rest = [], np.arange(len(prints))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= distance
            if near.any():
                links += [(at, other) for other in rest[near]]
                reached += rest[near].tolist()
                rest = rest[~near]
    return links


def _connect(distance: int):
    """Reads members sorted by bucket and yields each bucket's links."""

    def links_of(columns: list[np.ndarray], ends: np.ndarray):
        prints = columns[-1].view(np.uint64)
        a, b = [], []
        for low, high in zip(np.concatenate([[0], ends[:-1]]), ends):
            for i, j in spanning_links(prints[low:high], distance):
                a.append(low + i)
                b.append(low + j)
        found = columns[-1]
        return pa.RecordBatch.from_arrays([pa.array(found[np.array(x, np.int64)]) for x in (a, b)], ["a", "b"])

    def connect(batches):
        held = None
        for batch in batches:
            columns = [np.asarray(c) for c in batch.columns]
            if held is not None:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            new = np.zeros(max(len(columns[0]) - 1, 0), bool)
            for c in columns[:-1]:
                new |= c[1:] != c[:-1]
            ends = np.flatnonzero(new) + 1
            if len(ends):
                yield links_of(columns, ends)
                columns = [c[ends[-1]:] for c in columns]
            held = columns
        if held is not None and len(held[0]):
            yield links_of(held, np.array([len(held[0])]))

    return connect


def links(prints: DataFrame, distance: int = DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within `distance` bits.

    `prints` has one row for each distinct fingerprint, in the column `print`.
    """
    masks = F.array(*[F.lit(m) for m in variant_masks(distance)])
    index = prints.select("print", F.posexplode(masks).alias("variant", "_mask")).select(
        F.col("variant").cast("short").alias("variant"), F.col("print").bitwiseAND(F.col("_mask")).alias("bits"), "print")
    buckets = index.groupBy("variant", "bits").agg(
        F.count("*").alias("size"), F.min("print").alias("a"), F.max("print").alias("b")).filter("size > 1").checkpoint()
    twos = buckets.filter("size = 2").filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b")
    # of a larger bucket cut into n blocks, each member goes to the n tasks that compare its block with another
    larger = buckets.filter("size > 2").select("variant", "bits", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    met = index.join(larger, ["variant", "bits"]).withColumn("own", own).select(
        "variant", "bits", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "print")
    meeting = ["variant", "bits", "low", "high"]
    members = met.select("variant", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    found = members.repartition(*meeting).sortWithinPartitions(*meeting).mapInArrow(_connect(distance), "a long, b long")
    return twos.union(found).distinct()


def fingerprint_groups(docs: DataFrame, distance: int = DISTANCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, fingerprint, component_id).

    `fingerprint` has 16 hexadecimal digits.  `component_id` is the smallest key
    among all documents reachable over links of at most `distance` differing
    bits, the document included.
    """
    signed = docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(_sign, "doc long, print long").checkpoint()
    prints = signed.groupBy("print").agg(F.min("doc").alias("first"), F.count("*").alias("copies")).checkpoint()
    grouped = components(links(prints, distance)).withColumnRenamed("node", "print")
    known = prints.join(grouped, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = known.groupBy("component").agg(F.min("first").alias("component_id"))
    named = known.join(least, "component").select("print", "copies", "component_id").checkpoint()
    # at most a thousand fingerprints hold over a thousandth of all rows each; these rows need no shuffle
    often = F.lit(signed.count() / 1000)
    hot = named.filter(F.col("copies") > often).select("print", F.col("component_id").alias("hot_id"))
    sent = signed.join(F.broadcast(hot), "print", "left")
    spread = sent.filter("hot_id is null").drop("hot_id").join(named.filter(F.col("copies") <= often), "print")
    rows = sent.filter("hot_id is not null").select("doc", "print", F.col("hot_id").alias("component_id")).union(
        spread.select("doc", "print", "component_id"))
    return rows.select(F.col("doc").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
