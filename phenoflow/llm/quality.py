"""Rejects text that a model of trusted text finds surprising.

An interpolated modified Kneser-Ney model of character trigrams is fitted on four
fifths of all trusted documents.  It gives every document its perplexity a
character; a document is rejected when that exceeds a high quantile by a margin.
The quantile is taken over the trusted documents of its language in the fifth that
the model does not learn from, as text that it knows surprises it less.

Null and empty texts have no perplexity and are kept, as are documents of a
language without trusted text in that fifth.  A null language counts as a language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One in so many trusted documents sets the limits, and is not learnt from.
HELD_OUT = 5
#: Trigrams of so many frequent characters are looked up in a table; all others are searched for.
ALPHABET = 128
_BITS = 21  # enough for any code point
QUANTILE, MARGIN = 0.995, 1.05
SLICE_CHARS = 1 << 19


@dataclass(frozen=True)
class Level:
    """One length of n-grams: what each n-gram keeps of its context, and what the context leaves to shorter ones."""

    grams: np.ndarray
    kept: np.ndarray
    contexts: np.ndarray
    left: np.ndarray

    @classmethod
    def of_counts(cls, grams: np.ndarray, n: np.ndarray) -> Level:
        """From sorted n-grams, 21 bits a character, and their counts."""
        # three discounts, for counts of one, two, and three or more
        t = [max(int((n == i).sum()), 1) for i in range(1, 5)]
        y = t[0] / (t[0] + 2 * t[1])
        discount = np.array([0.0] + [min(max(i - (i + 1) * y * t[i] / t[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)])
        taken = discount[np.minimum(n, 3)]
        contexts, where = np.unique(grams >> _BITS, return_inverse=True)
        total = np.bincount(where, weights=n)
        return cls(grams, (n - taken) / total[where], contexts, np.bincount(where, weights=taken) / total)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), otherwise)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


def kneser_ney(grams: np.ndarray, n: np.ndarray) -> list[Level]:
    """Levels for one, two and three characters, from sorted trigrams and their counts.

    A shorter n-gram counts the different characters seen before it.
    """
    levels = [Level.of_counts(grams, n)]
    for bits in (2 * _BITS, _BITS):
        grams, n = np.unique(grams & ((1 << bits) - 1), return_counts=True)
        levels.insert(0, Level.of_counts(grams, n))
    return levels


def log_probabilities(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """log10 P(c | a, b) of trigrams a, b, c; a character never seen has the share of one."""
    p = np.full(len(grams), 1 / (len(levels[0].grams) + 1))
    for length, level in enumerate(levels, 1):
        gram = grams & ((1 << length * _BITS) - 1)
        p = _find(level.grams, level.kept, gram, 0.0) + _find(level.contexts, level.left, gram >> _BITS, 1.0) * p
    return np.log10(p).astype(np.float32)


def _codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, two zeros before each, and where each text begins."""
    joined = np.frombuffer("".join("\0\0" + (t or "") for t in texts).encode("utf-32-le", "replace"), np.uint32)
    return joined, np.concatenate([[0], np.cumsum([2 + len(t or "") for t in texts])])


def _pack(codes: np.ndarray) -> np.ndarray:
    """Every three characters in a row as one number."""
    wide = codes.astype(np.int64)
    return (wide[:-2] << 2 * _BITS) | (wide[1:-1] << _BITS) | wide[2:]


def _slices(column):
    """Row ranges of about SLICE_CHARS characters."""
    at, size = 0, 0
    lengths = [len(x.as_py() or "") for x in column]
    for i, n in enumerate(lengths):
        size += n
        if size >= SLICE_CHARS or i == len(lengths) - 1:
            yield at, i + 1
            at, size = i + 1, 0


def _count_trigrams(batches):
    for batch in batches:
        for a, b in _slices(batch.column(0)):
            codes, begins = _codes(batch.column(0).slice(a, b - a).to_pylist())
            packed = _pack(codes)
            inside = np.ones(len(codes), bool)
            inside[begins[:-1]] = inside[begins[:-1] + 1] = False
            grams, n = np.unique(packed[inside[2:]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n, pa.int64())], ["gram", "n"])


@dataclass(frozen=True)
class Model:
    """Trigrams of any characters, and a table of all trigrams of the most frequent ones.

    `classes` numbers the frequent characters from 1; 0 is any other.
    """

    levels: list[Level]
    classes: np.ndarray
    frequent: np.ndarray

    def logs(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of each character from the third on."""
        c = self.classes[codes].astype(np.int32)
        logs = self.frequent[(c[:-2] * ALPHABET + c[1:-1]) * ALPHABET + c[2:]]
        rare = c == 0
        others = np.flatnonzero(rare[:-2] | rare[1:-1] | rare[2:])
        if len(others):
            grams, where = np.unique(_pack(codes)[others], return_inverse=True)
            logs[others] = log_probabilities(self.levels, grams)[where]
        return logs


def fit(trusted: DataFrame, text: str = "text") -> Model:
    """The model of all given texts; its size follows the different trigrams in them."""
    counted = trusted.select(text).mapInArrow(_count_trigrams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas().sort_values("gram")
    gram, n = counted["gram"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)
    seen, where = np.unique(gram & ((1 << _BITS) - 1), return_inverse=True)
    often = np.bincount(where, weights=n, minlength=len(seen))
    chosen = seen[np.lexsort((seen, -often))]
    chosen = np.concatenate([[0], chosen[chosen != 0][: ALPHABET - 2]]).astype(np.int64)  # 0 stands before a text
    classes = np.zeros(0x110000, np.uint8)
    classes[chosen] = np.arange(1, 1 + len(chosen))
    levels = kneser_ney(gram, n)
    frequent, used = np.zeros((ALPHABET,) * 3, np.float32), slice(1, 1 + len(chosen))
    grams = (chosen[:, None, None] << 2 * _BITS) | (chosen[:, None] << _BITS) | chosen
    frequent[used, used, used] = log_probabilities(levels, grams.ravel()).reshape(grams.shape)
    return Model(levels, classes, frequent.ravel())


def perplexities(docs: DataFrame, model: Model, keys: list[str], text: str = "text") -> DataFrame:
    """One row per document: its keys and `perplexity`, null without text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        known = sent.value
        for batch in batches:
            column, out = batch.column(len(keys)), []
            for a, b in _slices(column):
                codes, begins = _codes(column.slice(a, b - a).to_pylist())
                logs = np.zeros(len(codes) + 1)
                np.cumsum(known.logs(codes), dtype=np.float64, out=logs[3:])
                first, last = begins[:-1] + 2, begins[1:]
                n = last - first
                out += [10 ** -((logs[y] - logs[x]) / m) if m else None for x, y, m in zip(first, last, n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], pa.array(out, pa.float64())], [*keys, "perplexity"])

    kinds = ", ".join(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keys)
    return docs.select(*keys, text).mapInArrow(score, f"{kinds}, perplexity double")


def texts_of(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The documents whose `key` is among the `_key` of `ids`.

    Both sides are always dealt out by their key: ids may be as many as documents,
    too many for every task to hold, and what the join writes then grows with the
    documents alone.
    """
    return docs.join(ids.hint("merge"), F.col(key) == F.col("_key"), "left_semi")


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document: (key, lang, perplexity, threshold, rejected).

    `labels` has `quality` 1 for trusted documents, by the same key.
    """
    docs = docs.select(key, text, lang)
    trusted = labels.filter("quality = 1").select(F.col(key).alias("_key")).distinct()
    apart = F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(HELD_OUT)) == 0
    model = fit(texts_of(docs, trusted.filter(~apart), key), text)
    scored = perplexities(docs, model, [key, lang], text).checkpoint()
    limits = (
        scored.join(trusted.filter(apart), F.col(key) == F.col("_key"), "left_semi").groupBy(F.col(lang).alias("_lang"))
        .agg((F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN).alias("threshold")))
    return scored.join(F.broadcast(limits), F.col(lang).eqNullSafe(F.col("_lang")), "left").select(
        key, lang, "perplexity", "threshold", F.coalesce(F.col("perplexity") > F.col("threshold"), F.lit(False)).alias("rejected"))
