"""Runs of repeated words against a plain search, on texts made up for the tests."""

import random

import numpy as np

from phenoflow.llm import repetitions


def plain_runs(words):
    """All runs by trying every period; a stretch counts under its smallest period only."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q):
                held = found.setdefault((i, length), q)
                assert held <= q
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(150)]
    for _ in range(150):
        words = [str(rng.randrange(50)) for _ in range(rng.randint(5, 200))]
        for _ in range(2):  # say a phrase again and again, somewhere in the text
            at, q = rng.randrange(len(words)), rng.randint(1, 30)
            words[at: at] = (words[at: at + q] * 9)[: rng.randint(1, 200)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts + [None, "", " \n", "a", "A a A a A a a a a a a", "é é é é é é", "x\x85x " * 7, "ja " * 50_000, texts[200], texts[200]]


def test_runs_match_a_plain_search(spark):
    texts = _texts()
    # further columns have the names of intermediate ones, and must not matter
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in repetitions.collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(r["start"], r["period"], r["length"]) for r in found[i]["runs"]]
        expected = plain_runs(words) if len(words) < 10_000 else [(0, 1, 50_000)]
        assert runs == expected, text
        assert found[i]["collapsed"] == plain_collapse(words, runs)
    assert repetitions.collapse_runs(docs.filter("doc_id < 0")).count() == 0
    assert repetitions.collapse_runs(docs.union(docs)).count() == 2 * len(texts)


def test_the_wavelet_tree_gives_the_next_value():
    rng = np.random.default_rng(0)
    for n in (1, 2, 7, 64, 100):
        values = rng.permutation(n).astype(np.int32)
        tree = repetitions.WaveletTree(values)
        low = rng.integers(0, n, 200).astype(np.int32)
        high = (low + rng.integers(0, n - low + 1)).astype(np.int32)
        asked = rng.integers(0, n, 200).astype(np.int32)
        later = [[v for v in values[a:b] if v > x] for a, b, x in zip(low, high, asked)]
        assert tree.successor(low, high, asked).tolist() == [min(v) if v else -1 for v in later]
