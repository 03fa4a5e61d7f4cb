"""Finds stretches of text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that is at least `EXPONENT` periods long and that no neighbouring word extends.

The words of many documents form one sequence, with a mark after each document
that equals nothing.  For every power of two L, blocks of L words are taken at
each half block.  A run with a period of over L/2 and up to L words holds such a
block and its next occurrence one period later.  That occurrence is asked for by
internal pattern matching: the suffixes that begin with the block are a range of
the suffix array, and a wavelet tree over the array gives the smallest place in
that range after the block.  Occurrences so near each other lie in a progression,
whose step is the candidate period; the stretch is then extended both ways by
comparing ever shorter blocks.

A null text has no words, and neither has an empty one: no runs, and an empty
collapsed text.  Repeated rows are each given their runs.  Only the key and text
columns are read, and case matters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoflow.llm.words import slices, split_words

EXPONENT = 4
LEAST_WORDS = 6
#: Texts are searched in slices of about this many bytes.
SLICE_BYTES = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
#: Per byte: 0 between words, else the byte plus one.
_WORD_BYTES = np.array([0 if b == 32 or 9 <= b <= 13 else b + 1 for b in range(256)], np.uint64)


class WaveletTree:
    """Answers which value of a range of an array comes next after a given one.

    The values are split by their bits, highest first; each level keeps how many
    of the values before a place have a 0 there.
    """

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            zero = (values >> bit) & 1 == 0
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(zero, out=before[1:])
            self.levels.append((bit, before))
            values = np.concatenate([values[zero], values[~zero]])

    def count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many of the values at places low to high are smaller than `value`."""
        count = np.zeros(len(low), np.int32)
        for bit, before in self.levels:
            zeros_low, zeros_high = before[low], before[high]
            one = (value >> bit) & 1 == 1
            count += np.where(one, zeros_high - zeros_low, 0)
            low = np.where(one, low - zeros_low + before[-1], zeros_low)
            high = np.where(one, high - zeros_high + before[-1], zeros_high)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value at places low to high that `rank` others there are smaller than."""
        value = np.zeros(len(low), np.int32)
        for bit, before in self.levels:
            zeros_low, zeros_high = before[low], before[high]
            one = rank >= zeros_high - zeros_low
            value += one.astype(np.int32) << bit
            rank = np.where(one, rank - zeros_high + zeros_low, rank)
            low = np.where(one, low - zeros_low + before[-1], zeros_low)
            high = np.where(one, high - zeros_high + before[-1], zeros_high)
        return value

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest value over `value` at places low to high, or -1 where there is none."""
        rank = self.count_below(low, high, value + 1)
        some = np.flatnonzero(rank < high - low)
        out = np.full(len(low), -1, np.int32)
        out[some] = self.smallest(low[some], high[some], rank[some])
        return out


def sort_suffixes(ids: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes sorted by their words, and for each power of two the place of every block among them.

    Blocks of equal words have the same place: that of the first suffix beginning
    with them.  Words beyond the `longest` block asked for don't count.
    """
    n = len(ids)
    key, places = ids.astype(np.int64), []
    while True:
        order = np.argsort(key, kind="stable").astype(np.int32)
        ordered = key[order]
        first = np.ones(n, bool)
        first[1:] = ordered[1:] != ordered[:-1]
        place = np.empty(n, np.int32)
        place[order] = np.maximum.accumulate(np.where(first, np.arange(n, dtype=np.int32), 0))
        places.append(place)
        size = 1 << (len(places) - 1)
        if first.all() or 2 * size > longest:
            return order, places
        key = place.astype(np.int64) * (n + 1)
        key[: n - size] += place[size:] + 1


def _agree(places: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words after (or before) places a and b are equal, for a < b."""
    total = np.zeros(len(a), np.int32)
    for level in reversed(range(len(places))):
        size, place = np.int32(1 << level), places[level]
        live = np.arange(len(a))
        while len(live):
            at = a[live] - total[live] - size if back else a[live] + total[live]
            other = at + (b[live] - a[live])
            same = (at >= 0) & (place[np.maximum(at, 0)] == place[np.maximum(other, 0)])
            live = live[same]
            total[live] += size
    return total


def find_runs(ids: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of a sequence that ends with a word seen nowhere else.

    `longest` is the length of the longest document in it.
    """
    none = np.zeros(0, np.int32)
    if longest < LEAST_WORDS:
        return none, none, none
    suffixes, places = sort_suffixes(ids, longest // 2)
    tree = WaveletTree(suffixes)
    starts, periods = [], []
    for level, place in enumerate(places):
        size = 1 << level
        sizes = np.bincount(place, minlength=len(ids)).astype(np.int32)
        at = np.arange(0, len(ids), max(size // 2, 1), dtype=np.int32)
        low = place[at]
        again = sizes[low] > 1
        at, low = at[again], low[again]
        step = tree.successor(low, low + sizes[low], at) - at
        near = (2 * step > size) & (step <= size)
        starts.append(at[near])
        periods.append(step[near])
    start, period = np.concatenate(starts), np.concatenate(periods)
    length = period + _agree(places, start, start + period, back=False)
    before = _agree(places, start, start + period, back=True)
    start, length = start - before, length + before
    long = length >= np.maximum(LEAST_WORDS, EXPONENT * period)
    found = np.unique(np.stack([start[long], period[long], length[long]], axis=1), axis=0)
    return found[:, 0], found[:, 2], found[:, 1]


def _collapse(text: bytes, runs: list[dict]) -> bytes:
    """The words of a text, without those of each run after its first period."""
    words = text.split()
    if runs:
        keep = np.ones(len(words), bool)
        for run in runs:
            keep[run["start"] + run["period"]: run["start"] + run["length"]] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def _search(batches):
    for batch in batches:
        for part in slices(batch, 1, SLICE_BYTES):
            words = split_words(part.column(1), _WORD_BYTES)
            counts = np.diff(words.first)
            vocabulary, ids = np.unique(words.hashes, return_inverse=True)
            ids = np.insert(ids, words.first[1:], len(vocabulary) + np.arange(part.num_rows))
            first = words.first + np.arange(part.num_rows + 1)
            runs = [[] for _ in range(part.num_rows)]
            for start, length, period in zip(*find_runs(ids, int(counts.max(initial=0)))):
                doc = int(np.searchsorted(first, start, side="right")) - 1
                runs[doc].append({"start": int(start - first[doc]), "length": int(length), "period": int(period)})
            texts = part.column(1).cast(pa.large_binary())
            collapsed = pa.array([_collapse(t.as_py() or b"", r) for t, r in zip(texts, runs)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, _ARROW_RUNS), collapsed], ["key", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, runs, collapsed).

    `runs` has each run's start, length and period in words, by start and then
    period.  `collapsed` is the text with one space between its words and without
    what each run says again after its first period.
    """
    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key), F.col(text)).mapInArrow(_search, f"key {kind}, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("key", key)
