"""Finds benchmark passages in documents with suffix arrays over their words.

Each task turns its share of the documents into a suffix array: the places where
a passage could begin, sorted by the words that follow.  Every suffix of every
benchmark item is looked up there by binary search, which gives all verbatim
matches of at least ten words (or of the whole item, when it is shorter) with
their places.  Places followed by a word that no item has cannot begin a match
and are left out of the array.

The benchmark is a stated query set: it is cut into blocks of a bounded size, and
each block is sent to all tasks.  A null text has no words; an item without words
matches nothing; repeated items are reported under each of their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoflow.llm.words import ALPHANUMERIC, slices, split_words

WINDOW = 10
#: Characters of benchmark text sent to the tasks at once.
BLOCK_CHARS = 16_000_000
#: Texts are searched in slices of about this many bytes.
SLICE_BYTES = 4 << 20

MATCHES = "array<struct<item:string,start:int,length:int>>"
_ARROW_MATCHES = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))


class Passages:
    """The suffixes of a block of benchmark items, as sorted distinct word windows."""

    def __init__(self, items: list[tuple[str, str]]):
        words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        self.names = [name for name, _ in items]
        self.vocabulary, ids = np.unique(words.hashes, return_inverse=True)
        counts = np.diff(words.first)
        self.shortest = int(np.minimum(counts[counts > 0], WINDOW).min()) if (counts > 0).any() else 0
        sizes = np.minimum(counts, WINDOW)
        starts = np.concatenate([np.arange(a, b - s + 1) for a, b, s in zip(words.first[:-1], words.first[1:], sizes) if s] or [np.zeros(0, np.int64)])
        self.item = np.searchsorted(words.first, starts, side="right") - 1
        self.place = starts + self.item * WINDOW  # a gap between items
        size = sizes[self.item]
        keys, where = np.unique(_keys((ids + 1).astype(np.uint32), starts, size), return_inverse=True)
        self.keys, order = keys, np.argsort(where, kind="stable")
        self.item, self.place = self.item[order], self.place[order]
        self.bounds = np.searchsorted(where[order], np.arange(len(keys) + 1))
        self.size = size[order][self.bounds[:-1]] if len(keys) else size

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.uint32)


def _keys(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The next words after each start, as byte strings that sort as the words do."""
    steps = np.arange(WINDOW)
    at = np.minimum(starts[:, None] + steps, max(len(ids) - 1, 0))
    table = np.where(steps < np.asarray(sizes)[:, None], ids[at] if len(ids) else 0, 0).astype(">u4")
    return np.ascontiguousarray(table).view(f"S{4 * WINDOW}").ravel()


def _expand(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range [lo, hi), and the range each belongs to."""
    n = hi - lo
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + lo[owner], owner


def find_matches(texts: pa.Array, passages: Passages) -> tuple[np.ndarray, list[list[dict]]]:
    """Word count and longest verbatim matches of each text."""
    words = split_words(texts, ALPHANUMERIC)
    counts, found = np.diff(words.first), [[] for _ in range(len(texts))]
    if not passages.shortest or not len(words.hashes):
        return counts, found
    ids = passages.word_ids(words.hashes)
    known = np.flatnonzero(ids)
    stops = np.union1d(np.flatnonzero(ids == 0), words.first)
    run = stops[np.searchsorted(stops, known, side="right")] - known if len(known) else known
    begins, run = known[run >= passages.shortest], run[run >= passages.shortest]
    keys = _keys(ids, begins, np.minimum(run, WINDOW))
    order = np.argsort(keys, kind="stable")
    suffixes = keys[order]
    # a short item matches every suffix that begins with it: all keys up to its own, filled up with the highest byte
    raw = np.frombuffer(passages.keys.tobytes(), np.uint8).reshape(len(passages.keys), 4 * WINDOW).copy()
    raw[np.arange(4 * WINDOW) >= 4 * passages.size[:, None]] = 255
    highest = np.ascontiguousarray(raw).view(f"S{4 * WINDOW}").ravel()
    lo, hi = np.searchsorted(suffixes, passages.keys, side="left"), np.searchsorted(suffixes, highest, side="right")
    at, window = _expand(lo, hi)
    start = begins[order[at]]
    pick, occurrence = _expand(passages.bounds[window], passages.bounds[window + 1])
    start, size, place, item = start[occurrence], passages.size[window[occurrence]], passages.place[pick], passages.item[pick]
    # matches of neighbouring suffixes at neighbouring places are one longer match
    order = np.lexsort((start, place - start))
    start, size, place, item = start[order], size[order], place[order], item[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(place - start) != 0) | (np.diff(start) != 1) | (np.diff(item) != 0)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(start)) - 1 if len(heads) else heads
    doc = np.searchsorted(words.first, start[heads], side="right") - 1
    for d, i, s, e in zip(doc, item[heads], start[heads] - words.first[doc], start[tails] + size[tails] - words.first[doc]):
        found[d].append({"item": passages.names[i], "start": int(s), "length": int(e - s)})
    return counts, found


def benchmark_blocks(benchmark: DataFrame, item: str, text: str) -> list[DataFrame]:
    chars = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    n = 1 + chars // BLOCK_CHARS
    return [benchmark.filter(F.pmod(F.xxhash64(item, text), F.lit(n)) == i) for i in range(n)]


def locate(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: (key, n_words, matches), with places and lengths in words."""
    blocks = benchmark_blocks(benchmark, item, item_text)
    kind = docs.schema[key].dataType.simpleString()
    out = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    for number, block in enumerate(blocks, 1):
        rows = block.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.coalesce(item_text, F.lit(""))).collect()
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])
        out = out.mapInArrow(_searcher(sent, last=number == len(blocks)), f"key {kind}, text string, n_words long, matches {MATCHES}")
    return out.select(F.col("key").alias(key), "n_words", "matches")


def _searcher(sent, last: bool):
    def search(batches):
        passages = Passages(sent.value)
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                counts, found = find_matches(part.column(1), passages)
                earlier = part.column(3).to_pylist() if part.column(3).values is not None and len(part.column(3).flatten()) else [[]] * part.num_rows
                text = pa.nulls(part.num_rows, pa.string()) if last else part.column(1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), text, pa.array(counts, pa.int64()), pa.array([a + b for a, b in zip(earlier, found)], _ARROW_MATCHES)],
                    ["key", "text", "n_words", "matches"])

    return search


def matched_words(matches: Column) -> Column:
    """Words inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("sum"), F.lit(0).alias("at")),
        lambda s, x: F.struct((s["sum"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["at"], x["a"]))).alias("sum"), F.greatest(s["at"], x["b"]).alias("at")),
        lambda s: s["sum"]).cast("long")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage."""
    hit = locate(docs, benchmark, key, text).filter(F.size("matches") > 0).select(F.col(key).alias("_hit"))
    return docs.join(hit, F.col(key).eqNullSafe(F.col("_hit")), "left_anti")
