"""Scores whole documents with a gated recurrent word model trained on the corpus.

Words fall into classes: the most frequent `TOP` words by rank, all others by
their last letter, and the end of a document.  A gated recurrent network reads a
document from its first word to its end, carrying its state from one window to
the next, and predicts each next word as class, then word in the class.  Inside
a class of frequent words the network decides too; inside a class of other words
their corpus counts do, with one added to each and one place for a new word.

Counts come from all training documents, by a shuffle.  So do the weights: each
task continues from common first weights over its own share of the documents, by
back-propagation truncated to a window, and the results are averaged.

A null text is empty and consists of its end alone.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoflow.llm.words import SPACED, slices, split_words

HIDDEN = 16
WIDE = 32
FREQUENT_CLASSES, LETTER_CLASSES = 16, 15
TOP = WIDE * FREQUENT_CLASSES
CLASSES = FREQUENT_CLASSES + LETTER_CLASSES + 1
END = CLASSES - 1
WINDOW, STREAMS = 16, 1024
RATE = 0.01
#: Documents that the first weights are trained on, at most.
FIRST_DOCS = 400
#: Words with at least this share of all tokens are sent to every task: 1 / SHARE words at most.
SHARE = 2e-6
END_HASH = -1
#: Bytes of text that a task works on at once.
SLICE_BYTES = 10 << 20


def letter_class(last_byte: np.ndarray) -> np.ndarray:
    return FREQUENT_CLASSES + last_byte.astype(np.int64) % LETTER_CLASSES


class Vocabulary:
    """The frequent words, and how many tokens and words each letter class has."""

    def __init__(self, hashes, counts, tokens, distinct, class_tokens, class_words, ends):
        order = np.lexsort((hashes, -counts))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        by = np.argsort(hashes)
        self.hashes, self.counts, self.rank = hashes[by], counts[by], rank[by]
        self.tokens, self.distinct = tokens, distinct
        self.word_shares = np.zeros((FREQUENT_CLASSES, WIDE))
        self.word_shares.ravel()[: min(TOP, len(order))] = counts[order[:TOP]]
        self.class_shares = np.concatenate([self.word_shares.sum(axis=1), class_tokens, [ends]])
        self.class_log = np.zeros(CLASSES)
        self.class_log[FREQUENT_CLASSES:END] = np.log10(np.maximum(class_tokens + class_words + 1, 1))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word among the frequent ones, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


class Network:
    """A gated recurrent layer with a class-factored softmax, in float32 NumPy."""

    def __init__(self, weights: list[np.ndarray] | None = None, words: np.ndarray | None = None, classes: np.ndarray | None = None):
        """Given weights, or new ones that predict each class and frequent word by its share of the tokens."""
        rng = np.random.default_rng(7)
        small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        # input table (frequent words, then classes), recurrence, class output, word output, and their biases
        self.w = weights or [small(TOP + CLASSES, 3 * HIDDEN), small(HIDDEN, 3 * HIDDEN), small(HIDDEN, CLASSES), np.log(classes + 1).astype(np.float32), small(FREQUENT_CLASSES, HIDDEN, WIDE), np.log(words + 0.01).astype(np.float32)]
        self.speed = [np.full_like(w, 1e-6) for w in self.w]

    def forward(self, x: np.ndarray, reset: np.ndarray, h: np.ndarray):
        """States of a window of inputs x[t, stream], from state h; `reset` clears it before a step."""
        table, rec = self.w[0], self.w[1]
        steps = []
        states = np.empty((len(x), len(h), HIDDEN), np.float32)
        for t in range(len(x)):
            h = h * ~reset[t][:, None]
            a, u = table[x[t]], h @ rec
            gates = 1 / (1 + np.exp(-(a[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])))
            z, r, un = gates[:, :HIDDEN], gates[:, HIDDEN:], u[:, 2 * HIDDEN:]
            n = np.tanh(a[:, 2 * HIDDEN:] + r * un)
            steps.append((h, z, r, un, n))
            h = n + z * (h - n)
            states[t] = h
        return states, steps, h

    def outputs(self, states: np.ndarray, classes: np.ndarray, words: np.ndarray, learn: bool = False):
        """Natural log probability of each target, and with `learn` the gradients."""
        _, _, wc, bc, ww, bw = self.w
        p = states @ wc + bc
        p -= p.max(axis=1, keepdims=True)
        e = np.exp(p)
        total = e.sum(axis=1, keepdims=True)
        rows = np.arange(len(p))
        logs = p[rows, classes] - np.log(total[:, 0])
        grads = None
        if learn:
            d = e / total
            d[rows, classes] -= 1
            grads = [d @ wc.T, states.T @ d, d.sum(axis=0), np.zeros_like(ww), np.zeros_like(bw)]
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(FREQUENT_CLASSES + 1))
        for c in range(FREQUENT_CLASSES):
            at = order[bounds[c]: bounds[c + 1]]
            if not len(at):
                continue
            s = states[at]
            q = s @ ww[c] + bw[c]
            q -= q.max(axis=1, keepdims=True)
            e = np.exp(q)
            total = e.sum(axis=1, keepdims=True)
            own = np.arange(len(at))
            logs[at] += q[own, words[at]] - np.log(total[:, 0])
            if learn:
                d = e / total
                d[own, words[at]] -= 1
                grads[0][at] += d @ ww[c].T
                grads[3][c], grads[4][c] = s.T @ d, d.sum(axis=0)
        return logs, grads

    def learn(self, x, reset, h, classes, words, real):
        """One step of truncated back-propagation over a window; returns the last state."""
        states, steps, last = self.forward(x, reset, h)
        flat = np.flatnonzero(real.ravel())
        _, (ds, dwc, dbc, dww, dbw) = self.outputs(states.reshape(-1, HIDDEN)[flat], classes.ravel()[flat], words.ravel()[flat], learn=True)
        down = np.zeros((x.size, HIDDEN), np.float32)
        down[flat] = ds
        down = down.reshape(len(x), -1, HIDDEN)
        rec, drec = self.w[1], np.zeros_like(self.w[1])
        inputs = np.empty((len(x), x.shape[1], 3 * HIDDEN), np.float32)
        dh = np.zeros_like(h)
        for t in range(len(x) - 1, -1, -1):
            before, z, r, un, n = steps[t]
            dh = dh + down[t]
            dn = dh * (1 - z) * (1 - n * n)
            dz, dr = dh * (before - n) * z * (1 - z), dn * un * r * (1 - r)
            inputs[t] = np.concatenate([dz, dr, dn], axis=1)
            through = np.concatenate([dz, dr, dn * r], axis=1)
            drec += before.T @ through
            dh = (dh * z + through @ rec.T) * ~reset[t][:, None]
        flat_x = x.ravel()
        order = np.argsort(flat_x, kind="stable")
        ids, heads = np.unique(flat_x[order], return_index=True)
        dtable = np.zeros_like(self.w[0])
        dtable[ids] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], heads, axis=0)
        for w, v, g in zip(self.w, self.speed, [dtable, drec, dwc, dbc, dww, dbw]):
            g = g / max(len(flat), 1)
            v *= 0.99
            v += 0.01 * g * g
            w -= RATE * g / (np.sqrt(v) + 1e-4)
        return last


def prepare(words, vocabulary: Vocabulary):
    """Tokens of all texts, each with its end: input id, class, word in class, log10 factor, document."""
    n = np.diff(words.first)
    ends = words.first[1:] + np.arange(len(n))
    size = len(words.hashes) + len(n)
    inner = np.ones(size, bool)
    inner[ends] = False
    found = vocabulary.find(words.hashes)
    rank = np.where(found >= 0, vocabulary.rank[found] if len(vocabulary.rank) else TOP, TOP)
    top = rank < TOP
    by_letter = letter_class(words.last_byte)
    count = np.where(found >= 0, vocabulary.counts[found] if len(vocabulary.counts) else 0, 0)
    classes, within, factor, ids = np.full(size, END), np.zeros(size, np.int64), np.zeros(size), np.full(size, TOP + END)
    classes[inner] = np.where(top, rank // WIDE, by_letter)
    within[inner] = np.where(top, rank % WIDE, 0)
    ids[inner] = np.where(top, rank, TOP + by_letter)
    factor[inner] = np.where(top, 0.0, np.log10(count + 1.0) - vocabulary.class_log[by_letter])
    known = np.zeros(size, bool)
    known[inner] = found >= 0
    base = np.zeros(size)
    base[inner] = np.log10(count + 1.0)
    doc = np.repeat(np.arange(len(n)), n + 1)
    return ids, classes, within, factor, known, base, doc


def windows(lengths: np.ndarray, streams: int = STREAMS):
    """Lay whole documents into parallel streams and cut these into windows.

    Yields (positions[t, stream], real[t, stream], number of streams still on);
    longest documents first, each to the shortest stream.
    """
    begins = np.concatenate([[0], np.cumsum(lengths)])
    heap = [(0, i) for i in range(min(streams, len(lengths)))]
    docs = [[] for _ in heap]
    for d in np.argsort(-lengths, kind="stable").tolist():
        size, i = heapq.heappop(heap)
        docs[i].append(d)
        heapq.heappush(heap, (size + int(lengths[d]), i))
    lines = sorted((np.concatenate([np.arange(begins[d], begins[d + 1]) for d in own]) for own in docs), key=len, reverse=True)
    sizes = np.array([len(x) for x in lines])
    flat, first = (np.concatenate(lines) if lines else np.zeros(0, np.int64)), np.concatenate([[0], np.cumsum(sizes)])[:-1]
    for t in range(0, int(sizes.max(initial=0)), WINDOW):
        on = int((sizes > t).sum())
        step = t + np.arange(WINDOW)[:, None]
        real = step < sizes[:on]
        yield flat[np.minimum(first[:on] + step, first[:on] + sizes[:on] - 1)], real, on


def run(network: Network, prepared, lengths: np.ndarray, learn: bool) -> np.ndarray | None:
    """Learn from whole documents, or return each document's log10 probability."""
    ids, classes, within, factor, _, _, doc = prepared
    first = np.zeros(len(ids), bool)
    first[np.concatenate([[0], np.cumsum(lengths)])[:-1]] = True
    before = np.where(first, TOP + END, np.roll(ids, 1))
    scores, h = np.zeros(len(lengths)), None
    for at, real, on in windows(lengths):
        h = np.zeros((on, HIDDEN), np.float32) if h is None else h[:on]
        if learn:
            h = network.learn(before[at], first[at] & real, h, classes[at], within[at], real)
            continue
        states, _, h = network.forward(before[at], first[at] & real, h)
        flat = at[real]
        logs, _ = network.outputs(states[real], classes[flat], within[flat])
        scores += np.bincount(doc[flat], weights=logs / np.log(10) + factor[flat], minlength=len(lengths))
    return None if learn else scores


def _word_counts(batches):
    """Each word's count in the training texts of a batch."""
    for batch in (part for whole in batches for part in slices(whole, 0, SLICE_BYTES)):
        words = split_words(batch.column(0), SPACED)
        hashes, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(hashes.view(np.int64), END_HASH)), pa.array(np.append(letter_class(words.last_byte[at]), END)), pa.array(np.append(n, batch.num_rows))],
            ["word", "class", "n"])


def _vocabulary(counts: DataFrame) -> Vocabulary:
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens, distinct = sum(r["n"] for r in by_class), sum(r["words"] for r in by_class)
    frequent = counts.filter((F.col("class") != END) & (F.col("n") >= F.lit(SHARE * tokens))).toPandas()
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in by_class:
        class_tokens[r["class"]], class_words[r["class"]] = r["n"], r["words"]
    ends = class_tokens[END]
    top = frequent.sort_values(["n", "word"], ascending=[False, True])
    hashes, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.lexsort((hashes, -n))[:TOP]
    np.subtract.at(class_tokens, top["class"].to_numpy()[order], n[order])
    np.subtract.at(class_words, top["class"].to_numpy()[order], 1)
    return Vocabulary(hashes, n, tokens, distinct, class_tokens[FREQUENT_CLASSES:END], class_words[FREQUENT_CLASSES:END], ends)


def _average_weights(training: DataFrame, vocabulary, text: str) -> list[np.ndarray]:
    """First weights from a few documents, then the mean of what each task makes of them."""
    known = vocabulary.value
    network = Network(words=known.word_shares, classes=known.class_shares)
    shapes = [w.shape for w in network.w]
    sample = training.orderBy(F.xxhash64("doc"), "doc").select("doc").limit(FIRST_DOCS)
    texts = [r[0] for r in training.join(F.broadcast(sample), "doc", "left_semi").select(F.substring(text, 1, 20_000)).collect()]
    if not texts:
        return network.w
    words = split_words(pa.array(texts, pa.string()), SPACED)
    for _ in range(4):
        run(network, prepare(words, vocabulary.value), np.diff(words.first) + 1, learn=True)
    common = training.sparkSession.sparkContext.broadcast(network.w)

    def train(batches):
        own, tokens = Network([w.copy() for w in common.value]), 0
        for batch in (part for whole in batches for part in slices(whole, 0, SLICE_BYTES)):
            found = split_words(batch.column(0), SPACED)
            run(own, prepare(found, vocabulary.value), np.diff(found.first) + 1, learn=True)
            tokens += len(found.hashes) + batch.num_rows
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([np.concatenate([w.ravel() for w in own.w])], pa.list_(pa.float32()))], ["tokens", "w"])

    parts = training.select(text).mapInArrow(train, "tokens long, w array<float>")
    mean = (
        parts.select("tokens", F.posexplode("w").alias("at", "w")).groupBy("at")
        .agg((F.sum(F.col("w") * F.col("tokens")) / F.sum("tokens")).alias("w")).toPandas().sort_values("at"))
    flat = mean["w"].to_numpy(np.float32)
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    return [w.reshape(s) for w, s in zip(np.split(flat, cuts), shapes)]


def score(docs: DataFrame, in_training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, n_tokens, n_known, train_tokens, base_score, score).

    Scores are log10 probabilities of the whole text and its end: `base_score` by
    add-one word counts, `score` by the network.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    training = docs.filter(in_training).select(F.col(key).alias("doc"), text)
    counts = (
        training.select(text).mapInArrow(_word_counts, "word long, class long, n long")
        .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")).checkpoint())
    vocabulary = spark.sparkContext.broadcast(_vocabulary(counts))
    known = vocabulary.value
    ends = counts.filter(F.col("class") == END).agg(F.sum("n")).first()[0] or 0
    weights = spark.sparkContext.broadcast(_average_weights(training, vocabulary, text))

    def read(batches):
        network = Network(weights.value)
        for batch in (part for whole in batches for part in slices(whole, 1, SLICE_BYTES)):
            words = split_words(batch.column(1), SPACED)
            lengths = np.diff(words.first) + 1
            prepared = prepare(words, vocabulary.value)
            _, _, _, _, familiar, base, doc = prepared
            total = lambda v: np.bincount(doc, weights=v, minlength=len(lengths))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.array(total(familiar).astype(np.int64)), pa.array(total(base)), pa.array(run(network, prepared, lengths, learn=False))],
                ["doc", "n_tokens", "n_known", "base", "score"])

    def rare(batches):
        for batch in (part for whole in batches for part in slices(whole, 1, SLICE_BYTES)):
            words = split_words(batch.column(1), SPACED)
            at = np.flatnonzero(vocabulary.value.find(words.hashes) < 0)
            doc = np.searchsorted(words.first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), pa.array(words.hashes[at].view(np.int64))], ["doc", "word"])

    source = docs.select(F.col(key).alias("doc"), text)
    others = counts.filter((F.col("class") != END) & (F.col("n") < F.lit(SHARE * known.tokens))).select("word", "n")
    from_counts = (
        source.mapInArrow(rare, f"doc {kind}, word long").join(others, "word")
        .groupBy("doc").agg(F.count("*").alias("rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("logs")))
    each = float(np.log10(known.tokens + known.distinct + 1))
    scored = source.mapInArrow(read, f"doc {kind}, n_tokens long, n_known long, base double, score double").join(from_counts, "doc", "left")
    more = F.coalesce("logs", F.lit(0.0))
    return scored.select(
        F.col("doc").alias(key), "n_tokens",
        (F.col("n_known") + F.coalesce("rare", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more + F.lit(float(np.log10(ends + 1))) - F.col("n_tokens") * F.lit(each)).alias("base_score"),
        (F.col("score") + more).alias("score"))
