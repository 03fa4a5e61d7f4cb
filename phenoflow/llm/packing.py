"""Packs tokenised documents into training sequences by harmonic classes.

A document's full-length stretches are sequences of their own.  What is left
belongs to class k when k such pieces, but no more, fit one sequence; where that
class would waste much room, the largest piece that fits a class exactly is cut
off first.  A class fills each sequence with k pieces, in the order of gapless
numbers within the class, so workers fill sequences independently.  The last,
part-filled sequence of every class goes, first-fit by falling length, into
shared ones; that is a bounded number of pieces whatever the size of the corpus.

Every piece carries its tokens, as little-endian 32-bit ids, and their checksum.
Ids are stored and shuffled at two bytes each, and only if they are asked for:
places are worked out without them.

A null text is an empty one and gives the end token alone.
"""

from __future__ import annotations

import json
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoflow.llm.numbering import number_within
from phenoflow.llm.words import slices

CAPACITY = 2048
END_TOKEN = 1
#: A piece is cut when its class would leave more than this part of it empty.
WASTE = 0.02
#: Words whose tokens a task remembers.
REMEMBERED = 300_000

#: Text encoded at once.
SLICE_BYTES = 1 << 22

#: How the tokenizer tells words, digits and signs apart, and marks the last token of a word.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"
#: Letters, then punctuation: the tokenizer treats the two apart, so each is encoded once for many words.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{-~"
_LETTER_CHARACTERS = "".join(c for c in map(chr, range(0x100)) if re.match(f"[{_LETTERS}]", c))
_MARK_CHARACTERS = "".join(c for c in map(chr, range(0x80)) if re.match(f"[{_MARKS}]", c))


def cut(tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int, int]]:
    """Pieces (start, length, class) of a document with so many tokens."""
    out = [(at, capacity, 1) for at in range(0, tokens - capacity + 1, capacity)]
    at = len(out) * capacity
    while at < tokens:
        left = tokens - at
        k = capacity // left
        if capacity // k - left > WASTE * left:
            k += 1
            out.append((at, capacity // k, k))
        else:
            out.append((at, left, k))
        at += out[-1][1]
    return out


def _first_fit(capacity: int):
    """Put the pieces into shared sequences: longest first, each into the first that has room."""

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc", "start"], ascending=[False, True, True])
        room, ids, offsets, first, previous = [], [], [], 0, None
        for length in pieces["length"]:
            if length != previous:
                first, previous = 0, length
            while first < len(room) and room[first] < length:
                first += 1
            if first == len(room):
                room.append(capacity)
            ids.append(first)
            offsets.append(capacity - room[first])
            room[first] -= length
        return pieces[["piece"]].assign(sequence_id=ids, offset=offsets)

    return pack


def check_rules(tokenizer_json: str) -> None:
    """Refuse a tokenizer whose words can't be encoded one by one, in lower case.

    `WordCoder` relies on texts being put in lower case and cut at white space, on
    letters and punctuation being told apart, and on tokens that mark a word's end.
    """
    rules = json.loads(tokenizer_json)
    steps = lambda name, kind: (rules.get(name) or {}).get(kind) or [rules.get(name) or {}]
    lower = [s.get("type") for s in steps("normalizer", "normalizers")]
    cuts = [(s.get("type"), s.get("behavior"), s.get("invert"), (s.get("pattern") or {}).get("Regex")) for s in steps("pre_tokenizer", "pretokenizers")]
    fits = (lower == ["NFC", "Replace", "Lowercase"] and cuts == [("Split", "Removed", True, _WORDS), ("ByteLevel", None, None, None)]
            and rules["model"].get("type") == "BPE" and rules["model"].get("end_of_word_suffix") == _WORD_END
            and len(rules["model"]["vocab"]) + len(rules["added_tokens"]) <= 1 << 16)
    if not fits:
        raise ValueError("the tokenizer must lower-case texts, part letters from punctuation, mark word ends and have at most 65,536 tokens")


class WordCoder:
    """Encodes texts by their different words, remembering the tokens of those it has seen.

    Words are found and told apart by Arrow.  Letters and the punctuation after them
    are encoded apart, so that few of them are new.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.known = Tokenizer.from_str(tokenizer_json), {}
        rules = json.loads(tokenizer_json)
        rules |= {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        self.spelled_out = Tokenizer.from_str(json.dumps(rules))
        self.ends = np.zeros(1 << 16, bool)
        self.ends[[i for token, i in rules["model"]["vocab"].items() if token.endswith(_WORD_END)]] = True
        spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: spelling.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, with the end token; null is empty."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        different = words.dictionary
        plain = pc.match_substring_regex(different, f"^[{_LETTERS}]+[{_MARKS}]*$")
        letters = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(different, _MARK_CHARACTERS)), "")
        others = pc.if_else(plain, pc.utf8_ltrim(different, _LETTER_CHARACTERS), different)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        encoded = self._each(letters, self._letters) + self._each(others, self._others)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 2
        at = words.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded[at].tolist()), np.uint16)
        stops = np.concatenate([[0], np.cumsum(sizes[at])])[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [np.append(ids[a:b], np.uint16(END_TOKEN)) for a, b in zip(stops, stops[1:])]

    @staticmethod
    def _each(words: pa.Array, encode) -> np.ndarray:
        """The ids of each word, encoding equal ones once."""
        found = words.dictionary_encode()
        ids = np.empty(len(found.dictionary), object)
        ids[:] = encode(found.dictionary.to_numpy(zero_copy_only=False).tolist())
        return ids[found.indices.to_numpy()]

    def _letters(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w and w not in self.known]
        for at in range(0, len(new), 1000):
            part = new[at: at + 1000]
            spelled = " ".join([w if w.isascii() else w.translate(self.spelling) for w in part])
            ids = np.array(self.spelled_out.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, np.uint16)
            stops = (2 * np.flatnonzero(self.ends[ids]) + 2).tolist()
            held = ids.tobytes()
            self.known.update(zip(part, [held[a:b] for a, b in zip([0, *stops], stops)]))
        return [self.known[w] if w else b"" for w in words]

    def _others(self, words: list[str]) -> list[bytes]:
        encode = lambda w: np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.uint16).tobytes()
        return [encode(w) if w else b"" for w in words]


def tokenise(docs: DataFrame, tokenizer_json: str, key: str, text: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: (doc, start, length, short_ids, ids_crc32, doc_tokens, k).

    `short_ids` takes two bytes a token; the checksum is that of the 32-bit ids.
    """
    check_rules(tokenizer_json)
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["doc", "start", "length", "short_ids", "ids_crc32", "doc_tokens", "k"]

    def encode(batches):
        coder = WordCoder(sent.value)
        for part in (part for batch in batches for part in slices(batch, 1, SLICE_BYTES)):
            rows = []
            for doc, ids in zip(part.column(0).to_pylist(), coder.texts(part.column(1))):
                wide = ids.astype("<u4")
                rows += [(doc, a, size, ids[a: a + size].tobytes(), zlib.crc32(wide[a: a + size]), len(ids), k) for a, size, k in cut(len(ids), capacity)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        encode, f"doc {kind}, start long, length long, short_ids binary, ids_crc32 long, doc_tokens long, k long")


def _widen(short_ids: pd.Series) -> pd.Series:
    return short_ids.map(lambda ids: np.frombuffer(ids, "<u2").astype("<u4").tobytes())


def pack(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece, with its document, place there, tokens, sequence and place in the sequence."""
    pieces = tokenise(docs, tokenizer_json, key, text, capacity).withColumn("piece", F.monotonically_increasing_id()).checkpoint()
    numbered = number_within(pieces.select("piece", "doc", "start", "length", "k"), "k", ["doc", "start"], pieces.count(), "place").checkpoint()
    in_full = F.col("place") < F.col("place_of") - F.col("place_of") % F.col("k")
    place = Window.partitionBy("k", "sequence").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    full = numbered.filter(in_full).withColumn("sequence", F.floor(F.col("place") / F.col("k"))).select(
        "piece", (F.shiftleft("k", 44) + F.col("sequence")).alias("sequence_id"),
        F.coalesce(F.sum("length").over(place), F.lit(0)).alias("offset"))
    rest = numbered.filter(~in_full).select("piece", "doc", "start", "length")
    shared = rest.withColumn("_one", F.lit(0)).groupBy("_one").applyInPandas(_first_fit(capacity), "piece long, sequence_id long, offset long")
    ids = F.pandas_udf(_widen, "binary")("short_ids").alias("ids")
    return pieces.join(full.union(shared), "piece").select(
        F.col("doc").alias(key), "start", "length", ids, "ids_crc32", "doc_tokens", "sequence_id", "offset")
