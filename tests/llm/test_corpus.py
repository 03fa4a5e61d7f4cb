"""Corpus operators against plain Python versions, on small texts made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from phenoflow.llm import decontamination, language, language_model, lines, near_duplicates, packing, pii, quality, queries, rules, sharding
from phenoflow.llm.words import SPACED, split_words

SPACE = " \t\n\r\x0b\x0c"


def _words(text):
    lower = (text or "").encode().lower().decode()
    return [w for w in re.split(f"[{SPACE}]+", lower) if w]


def _sentence(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [_sentence(rng, 80) for _ in range(12)]
    edited = []
    for text in base[:6]:
        for _ in range(4):
            words = text.split()
            words[rng.randrange(len(words))] = "edit" + str(rng.random())[2:6]
            edited.append(" ".join(words))
    odd = [None, "", " \n\t ", "One", "one", "two words", "A b\nc D e", "x" * 50_000, _sentence(rng, 30_000), base[0].upper()]
    return base + edited + odd + [base[1]] * 5


@pytest.fixture(scope="module")
def docs(spark, texts):
    # further columns have the names of intermediate ones, and must not matter
    rows = [(i, t, "src", "en", 7, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n long, node string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("doc_id < 0")


def test_words_match_a_plain_split(texts):
    found = split_words(pa.array(texts, pa.string()), SPACED)
    assert np.diff(found.first).tolist() == [len(_words(t)) for t in texts]
    seen = dict(zip((w for t in texts for w in _words(t)), found.hashes.tolist()))
    assert len(set(seen.values())) == len(seen)
    assert [seen[w] for t in texts for w in _words(t)] == found.hashes.tolist()


def test_near_duplicates_match_all_pairs(docs, none, texts):
    sets = []
    for t in texts:
        w = _words(t)
        sets.append({tuple(w[i: i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs, 85).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert near_duplicates.near_duplicates(none).count() == 0
    assert near_duplicates.keep_first(docs, 85).count() == len(set(group))


def test_near_duplicates_follow_a_chain_of_edits(spark):
    rng = random.Random(5)
    words, rows = _sentence(rng, 80).split(), []
    for i in range(40):  # each differs from the one before in one word, and the last from the first in forty
        rows.append((i, " ".join(words)))
        words[2 * i] = f"edit{i}"
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85)
    assert {r["component_id"] for r in found.collect()} == {0}


def test_no_member_of_a_large_family_is_lost(spark):
    rng = random.Random(0)
    words, rows = [f"w{i}" for i in range(200)], []
    for i in range(400):  # edited copies of a text that is not in the table
        copy = list(words)
        for at in rng.sample(range(200), rng.choice([1, 2, 2, 3, 3, 4])):
            copy[at] = f"e{rng.random()}"
        rows.append((i, " ".join(copy)))
    sets = near_duplicates.shingle_sets(pa.array([t for _, t in rows]))
    seen = np.unique(np.concatenate(sets))
    held = np.array([np.isin(seen, s, assume_unique=True) for s in sets], np.float32)
    both, sizes = held @ held.T, held.sum(axis=1)
    near = 100 * both >= 85 * (sizes[:, None] + sizes - both)
    group = np.arange(len(rows))
    while (lower := np.where(near, group, len(rows)).min(axis=1)).tolist() != group.tolist():
        group = lower
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group.tolist()))


def test_matches_cover_the_words_of_all_windows(spark, docs, texts):
    word = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
    split = lambda t: word.findall((t or "").encode().lower().decode())
    items = [(1, " ".join(texts[0].split()[5:30])), (2, texts[2][:200]), (10, "one"), (3, None), (4, "..."), (5, "never seen words"), (6, " ".join(texts[0].split()[5:30]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.locate(docs, benchmark).withColumn("hit", decontamination.matched_words("matches")).collect()
    for r in found:
        w, hit, names = split(texts[r["doc_id"]]), set(), set()
        for name, item in items:
            v = split(item)
            size = min(10, len(v))
            windows = {tuple(v[i: i + size]) for i in range(len(v) - size + 1)} if v else set()
            for i in range(len(w) - size + 1):
                if tuple(w[i: i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names.add(str(name))
        assert (r["n_words"], r["hit"], {m["item"] for m in r["matches"]}) == (len(w), len(hit), names), r["doc_id"]
    assert decontamination.remove_contaminated(docs, benchmark).count() == sum(r["hit"] == 0 for r in found)
    assert decontamination.locate(docs, benchmark.limit(0)).filter("size(matches) > 0").count() == 0


def test_personal_data_forms():
    # all made up; the card number is the usual test number
    text = "mail Jo.Doe@mail.example.org, @x.y@z.w or a@b; 10.0.0.255 300.1.1.1 card 4111-1111-1111-1111 or 4111111111111112 tel +49 (30) 1234-567 +1 2"
    found = [(k, text[a:b]) for k, a, b in pii.find_personal(text)]
    assert found == [("email", "Jo.Doe@mail.example.org"), ("email", "x.y@z.w"), ("ip", "10.0.0.255"), ("card", "4111-1111-1111-1111"), ("phone", "+49 (30) 1234-567")]
    assert pii.find_personal("1" * 200_000 + "a" * 200_000 + "@" * 1000) == []


def test_words_that_reveal_an_entity_are_found_and_replaced(spark):
    rng = random.Random(5)
    # made-up names and addresses
    rows = [(i, f"{_sentence(rng, 12)} Zorblatt writes from zed@mail.example.com {_sentence(rng, 12)}") for i in range(8)]
    rows += [(100 + i, f"{_sentence(rng, 15)} writes from home") for i in range(60)] + [(999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_disclosures(docs)
    texts = dict(rows)
    for r in found.collect():
        words = {(s["kind"], texts[r["doc_id"]][s["start"]: s["end"]]) for s in r["spans"]}
        assert words == ({("email", "zed@mail.example.com"), ("remove", "Zorblatt")} if r["doc_id"] < 8 else set())
    clean = {r["doc_id"]: r["text"] for r in pii.sanitise(docs, found).collect()}
    assert "Zorblatt" not in clean[0] and "[email]" in clean[0] and clean[100] == texts[100] and clean[999] is None


def test_shards_are_even_and_keep_equal_texts_together(docs, none, texts):
    rows = sharding.assign_shards(docs.filter("length(text) < 10000 or text is null"), 4).collect()
    shards, loads = collections.defaultdict(set), collections.Counter()
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        shards[text].add(r["shard"])
        loads[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in shards.values())
    assert max(loads.values()) <= 1.2 * min(loads.values())
    for shard in loads:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert sharding.assign_shards(none, 4).count() == 0


def test_packed_pieces_give_back_every_token(spark, docs, none, texts, tmp_path):
    from tokenizers import Tokenizer

    content = queries.tokenizer_json()
    tokenizer = Tokenizer.from_str(content)
    pieces, sequences, sums = collections.defaultdict(list), collections.defaultdict(list), {}
    for r in packing.pack(docs, content).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = ids[at: at + r["length"]]
            assert (r["start"], r["doc_tokens"], r["ids"]) == (at, len(ids), array("I", part).tobytes())
            sums[i, at] = zlib.crc32(r["ids"])
            at += r["length"]
        assert at == len(ids)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack(none, content).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r["doc_id"], r["start"]): r["ids_crc32"] for r in queries.packed_sequences(spark, str(tmp_path)).collect()} == sums


def test_rules_match_plain_counts(spark, docs, texts):
    rng = random.Random(1)
    more = ["## a b\n## a b\n\n|x|", " ".join(["a b c d e f g h i"] * 3), " ".join(rng.choices("ab", k=60)), "w " * 9]
    rows = spark.createDataFrame(list(enumerate(more)), "doc_id long, text string").unionByName(docs.select((F.col("doc_id") + 100).alias("doc_id"), "text"))
    for r in rules.apply_rules(rows).collect():
        text = r["text"] or ""
        words = [w for w in re.split(f"[{SPACE}]+", text) if w]
        windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        full = [x for x in text.split("\n") if x.strip(SPACE)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated)), text[:50]


def test_lines_common_on_a_site_are_dropped(spark):
    rows = [(i, "a", f"menu\nstory {i}\n\nfooter {i % 2}") for i in range(30)] + [(100 + i, "b", f"menu\nnews {i}") for i in range(5)]
    rows += [(200 + i, "c", "copied page\nof a site") for i in range(40)] + [(999, None, None)]
    pages = spark.createDataFrame(rows, "page long, host string, text string")
    out = {r["page"]: (r["text"], r["n_dropped_lines"]) for r in lines.drop_boilerplate(pages).collect()}
    assert out[3] == ("story 3\n", 2)
    small = spark.createDataFrame([(i, None, f"menu\n{_sentence(random.Random(i), 9)}", 7) for i in range(8)], "page long, host string, text string, n_dropped_lines int")
    assert all(r["n_dropped_lines"] == 1 and "menu" not in r["text"] for r in lines.drop_boilerplate(small).collect())
    assert lines.drop_boilerplate(pages.limit(0)).count() == 0
    assert out[101] == ("menu\nnews 1", 0) and out[201] == ("copied page\nof a site", 0) and out[999] == (None, 0)


def test_edited_copies_of_a_page_keep_their_lines(spark):
    rng = random.Random(6)
    article, rows = [_sentence(rng, 12) for _ in range(20)], []
    for i in range(20):
        copy = list(article)
        copy[i] += f" edit{i}"
        rows.append((i, "a", "\n".join(copy)))
    rows += [(100 + i, "a", f"menu\n{_sentence(rng, 30)}") for i in range(25)]
    out = {r["page"]: r["text"] for r in lines.drop_boilerplate(spark.createDataFrame(rows, "page long, host string, text string")).collect()}
    assert all(out[i] == text for i, _, text in rows[:20])
    assert all("menu" not in out[i] for i, _, _ in rows[20:])


def test_smoothed_probabilities_sum_to_one():
    counts, characters = np.random.default_rng(0).poisson(0.3, (20, 20, 20)), np.arange(20) * 1000 + 7
    gram = lambda a, b, c: (a.astype(np.int64) << 42) | (b << 21) | c
    seen = np.nonzero(counts)
    levels = quality.kneser_ney(gram(*[characters[i] for i in seen]), counts[seen])
    a, b, c = np.meshgrid(characters, characters, np.append(characters, 5), indexing="ij")  # 5 was never seen
    p = 10.0 ** quality.log_probabilities(levels, gram(a, b, c).ravel()).reshape(a.shape)
    assert np.allclose(p.sum(axis=2), 1, atol=1e-4) and (p > 0).all()


def test_scrambled_text_is_rejected_in_any_script(spark):
    rng = random.Random(12)
    ideographs = [chr(0x4E00 + i) for i in range(3000)]
    phrases = ["".join(rng.choices(ideographs, k=4)) for _ in range(1500)]  # made-up words
    good = ["".join(rng.choices(phrases, k=80)) for _ in range(150)]
    mixed = ["".join(rng.sample(text, len(text))) for text in good[:10]]
    latin = [_sentence(rng, 200) for _ in range(150)]  # makes the ideographs rare
    rows = [(i, t, "zh", 0) for i, t in enumerate(good)] + [(1000 + i, t, "en", 0) for i, t in enumerate(latin)] + [(500 + i, t, "zh", 0) for i, t in enumerate(mixed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _key int")
    labels = spark.createDataFrame([(r[0], 1) for r in rows if r[0] % 1000 < 120], "doc_id long, quality int")
    rejected = {r["doc_id"] for r in quality.judge(docs, labels).filter("rejected").collect()}
    assert set(range(500, 510)) <= rejected and len(rejected) <= 14


def test_model_of_trusted_text_rejects_junk(spark):
    rng = random.Random(2)
    rows = [(i, _sentence(rng, 60), "en") for i in range(200)] + [(500 + i, "".join(rng.choices("#$%&!XYZ ", k=300)), "en") for i in range(10)] + [(900, None, None), (901, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int")
    rejected = {r["doc_id"] for r in quality.judge(docs, labels).filter("rejected").collect()}
    assert set(range(500, 510)) <= rejected and len(rejected) <= 14


def test_language_of_held_out_texts(spark):
    stems = {"aa": ["tion", "the", "ing", "and", "wh"], "bb": ["eau", "les", "que", "ou", "ment"]}
    rng = random.Random(4)
    make = lambda lang: " ".join("".join(rng.choices(stems[lang], k=rng.randint(1, 3))) for _ in range(60))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)] + [(500, None, "aa"), (501, "12 !", None), (502, "½ ² Ⅷ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.language_samples(docs.filter("doc_id < 40"))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, samples).collect()}
    assert found[500] == found[501] == found[502] == "und"
    assert all(found[i] == lang for i, _, lang in rows[40:80])


def test_likelihood_of_whole_documents(docs, none, texts):
    rows = {r["doc_id"]: r for r in language_model.score(docs, F.col("doc_id") % 3 != 0).collect()}
    training = collections.Counter(w for i, t in enumerate(texts) if i % 3 for w in _words(t) + ["</end>"])
    n, v = sum(training.values()), len(training)
    for i, text in enumerate(texts):
        own = _words(text) + ["</end>"]
        expected = sum(np.log10((training[w] + 1) / (n + v + 1)) for w in own)
        r = rows[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in training for w in own), n)
        assert r["base_score"] == pytest.approx(expected) and r["score"] < 0
    assert language_model.score(none, F.lit(True)).count() == 0


def test_packing_refuses_a_tokenizer_that_joins_words():
    content = queries.tokenizer_json()
    packing.check_rules(content)
    with pytest.raises(ValueError):
        packing.check_rules(content.replace('"Lowercase"', '"NFD"'))


def test_language_samples_come_from_all_over_long_texts(spark):
    rows = [(i, "".join(chr(0x4E00 + k) for k in range(9000)), "zh", 1) for i in range(20)]
    sample = language.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string, _key int"))["zh"].decode()
    assert len({piece[0] for piece in sample.split("\n")}) > 10 and all(len(piece) == language.SAMPLE_CHARS for piece in sample.split("\n"))
