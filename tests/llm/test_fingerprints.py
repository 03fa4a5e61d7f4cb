"""Fingerprint groups against a plain comparison of all pairs, on texts made up for the tests."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from phenoflow.llm import fingerprints


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i: i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(keys, prints, distance=4):
    prints = np.array(prints, np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= distance
    group = np.array(keys)
    while (lower := np.where(near, group, group.max()).min(axis=1)).tolist() != group.tolist():
        group = lower
    return group.tolist()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    base = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 150, 400]))) for _ in range(60)]
    edited = []
    for text in base[:20]:
        for _ in range(8):
            words = text.split()
            for at in rng.sample(range(len(words)), 2):
                words[at] = f"edit{rng.random()}"
            edited.append("\n".join(words))
    odd = [None, "", " \t\n", "One", "one ", "Two words", "a b c d", "É b c d", "x" * 100_000, "long text of words " * 90_000, "a\x85b c d\x00e f"]
    return base + edited + odd + [base[3]] * 30


def test_groups_match_all_pairs(spark, texts):
    # further columns have the names of intermediate ones, and must not matter
    rows = [(i, t, "p", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, copies int")
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == plain_groups(range(len(texts)), prints)
    twice = docs.union(docs)
    assert fingerprints.fingerprint_groups(twice).count() == 2 * len(texts)
    assert fingerprints.fingerprint_groups(docs.filter("doc_id < 0")).count() == 0


def test_a_dense_family_split_over_tasks_stays_whole(spark):
    rng = random.Random(1)
    centre, weak = rng.getrandbits(64), rng.sample(range(64), 24)
    prints = {centre ^ sum(1 << bit for bit in rng.sample(weak, rng.choice([2, 3, 5, 6]))) for _ in range(600)}
    prints = sorted(prints | {rng.getrandbits(64) for _ in range(400)})
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    links = fingerprints.links(table, block=50).collect()
    assert all(bin((r["a"] ^ r["b"]) % 2**64).count("1") <= 4 for r in links)
    place = {p: i for i, p in enumerate(signed)}
    group = list(range(len(prints)))
    for r in links * 12:
        group[place[r["a"]]] = group[place[r["b"]]] = min(group[place[r["a"]]], group[place[r["b"]]])
    assert group == plain_groups(range(len(prints)), prints)
    members = 600 + 400
    assert len(links) < 64 * members  # far fewer than the pairs of the family


def test_every_few_bits_share_a_variant():
    rng = random.Random(2)
    masks = [m % 2**64 for m in fingerprints.variant_masks()]
    assert len(masks) == 64
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(a & m == b & m for m in masks)
