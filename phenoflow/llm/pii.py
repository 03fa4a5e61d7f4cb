"""Finds personal data and the words that give it away.

Emails, IP addresses, card and phone numbers are found by their form.  Each
distinct one is a protected entity.  The words near its mentions are candidates:
over the whole corpus, the pointwise mutual information of word and entity,
divided by the entity's own information content, tells how far the word reveals
it (1: whoever sees the word knows the entity).  Words above one threshold are
generalised to the class of the word, and above a second one removed.

A word counts as evidence only with `MIN_CONTEXTS` different surroundings, so
copies of one passage prove nothing.  A null text is empty and has no findings.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoflow.llm.words import ALPHANUMERIC, split_words

KINDS = ("email", "ip", "card", "phone")
#: Characters on each side of a mention in which words are candidates.
REACH = 80
MIN_CONTEXTS = 3
GENERALISE, REMOVE = 0.6, 0.85
#: Bits of the filter that keeps words which are no candidates from being shuffled; 512 KB.
FILTER_BITS = 1 << 22

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")

SPAN = "struct<kind:string,start:int,end:int>"
SCANNED = (
    f"key {{key}}, spans array<{SPAN}>, "
    "mentions array<struct<entity:bigint,context:bigint,terms:array<struct<term:bigint,start:int,end:int>>>>")
_TERM_TYPE = pa.struct([("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
_MENTION_TYPE = pa.list_(pa.struct([("entity", pa.int64()), ("context", pa.int64()), ("terms", pa.list_(_TERM_TYPE))]))
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str):
    """An email starts where the run of allowed characters before its @ does."""
    free = 0
    for found in _AT.finditer(text):
        before = text[max(free, text.rfind("@", 0, found.start()) + 1): found.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            yield found.start() - local, found.end()
            free = found.end()


def find_personal(text: str) -> list[tuple[str, int, int]]:
    """Spans of personal data, by kind and then by place; leftmost, not overlapping within a kind."""
    out = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(y := x.lstrip("0")) <= 3 and int(y or 0) <= 255 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return out


def _signed(hashes: np.ndarray) -> list[int]:
    return hashes.view(np.int64).tolist()


def _hash_strings(values: list[str]) -> list[int]:
    """One 64-bit hash for each string of letters and digits."""
    return _signed(split_words(pa.array(values, pa.string()), ALPHANUMERIC).hashes) if values else []


def _scan(batches):
    for batch in batches:
        all_spans, all_mentions, names, words = [], [], [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            spans = find_personal(text)
            mentions = []
            for kind, a, b in spans:
                low, high = max(0, a - REACH), b + REACH
                near = [m.span() for m in _WORD.finditer(text, low, high)]
                near = [
                    (x, y) for x, y in near
                    if y - x >= 3 and text[x:y].isalpha() and not any(x < e and s < y for _, s, e in spans)
                    and (x > low or low == 0) and y < high]
                names.append(kind + "".join(c for c in text[a:b].lower() if c.isalnum()))
                mentions.append((len(names) - 1, len(words), near))
                words += [text[x:y] for x, y in near]
            all_spans.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            all_mentions.append(mentions)
        entities, terms = _hash_strings(names), _hash_strings(words)
        rows = [[{
            "entity": entities[name],
            "context": hash(tuple(terms[at: at + len(near)])),
            "terms": [{"term": t, "start": x, "end": y} for t, (x, y) in zip(terms[at:], near)],
        } for name, at, near in mentions] for mentions in all_mentions]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(all_spans, _SPAN_TYPE), pa.array(rows, _MENTION_TYPE)], ["key", "spans", "mentions"])


def _candidate_filter(candidates: DataFrame) -> np.ndarray:
    """A bitmap with a set bit for each candidate word; its size does not depend on the corpus."""
    bit = F.pmod("term", F.lit(FILTER_BITS))
    words = candidates.groupBy(F.floor(bit / 64).cast("int").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(term, 64) as int))")).alias("bits"))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for row in words.collect():  # FILTER_BITS / 64 rows at most
        table[row["at"]] = row["bits"]
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _document_counts(docs: DataFrame, text: str, candidates: DataFrame) -> DataFrame:
    """In how many documents each candidate word occurs: (term, docs_with)."""
    sent = docs.sparkSession.sparkContext.broadcast(np.packbits(_candidate_filter(candidates)))

    def count(batches):
        wanted = np.unpackbits(sent.value).astype(bool)
        for batch in batches:
            words = split_words(batch.column(0), ALPHANUMERIC)
            at = np.flatnonzero(wanted[(words.hashes % np.uint64(FILTER_BITS)).astype(np.int64)])
            doc = np.searchsorted(words.first, at, side="right") - 1
            pairs = np.unique(np.rec.fromarrays([words.hashes[at], doc], names="term,doc"))
            terms, n = np.unique(pairs["term"], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n, pa.int64())], ["term", "n"])

    found = docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("docs_with"))
    return found.join(candidates, "term", "left_semi")


def find_disclosures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, spans), each span with kind, start and end in characters.

    Kinds are those of KINDS, then `generalise` and `remove` for revealing words.
    """
    schema = SCANNED.format(key=docs.schema[key].dataType.simpleString())
    scanned = docs.select(key, text).mapInArrow(_scan, schema).checkpoint()
    total = scanned.count()
    near = (
        scanned.select("key", F.explode("mentions").alias("m"))
        .select("key", "m.entity", "m.context", F.explode("m.terms").alias("t")).select("key", "entity", "context", "t.*"))
    mentioned = scanned.select("key", F.explode("mentions.entity").alias("entity")).distinct().groupBy("entity").agg(F.count("*").alias("docs_entity"))
    pairs = (
        near.groupBy("entity", "term").agg(F.count_distinct("key").alias("docs_both"), F.count_distinct("context").alias("contexts"))
        .filter(F.col("contexts") >= MIN_CONTEXTS).checkpoint())
    counts = _document_counts(docs, text, pairs.select("term").distinct())
    n = F.lit(float(max(total, 1)))
    shared = F.log(n * F.col("docs_both") / (F.col("docs_entity") * F.col("docs_with")))
    own = F.log(n / F.col("docs_entity"))
    revealing = (
        pairs.join(mentioned, "entity").join(counts, "term")
        .withColumn("disclosure", F.when(own > 0, shared / own))
        .filter(F.col("disclosure") >= GENERALISE)
        .select("entity", "term", F.when(F.col("disclosure") >= REMOVE, "remove").otherwise("generalise").alias("kind")))
    added = (
        near.join(revealing, ["entity", "term"]).select("key", F.struct("kind", "start", "end").alias("span")).distinct()
        .groupBy(F.col("key").alias("_key")).agg(F.sort_array(F.collect_list("span")).alias("added")))
    joined = scanned.join(added, F.col("key").eqNullSafe(F.col("_key")), "left")
    return joined.select(F.col("key").alias(key), F.when(F.col("added").isNull(), F.col("spans")).otherwise(F.concat("spans", "added")).alias("spans"))


def sanitise(docs: DataFrame, findings: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with findings replaced: data by its kind, words by their class or by nothing."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(value, found):
            if value is None or found is None:
                return value
            out, at = [], 0
            for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                if s["end"] <= at:
                    continue
                word = value[s["start"]: s["end"]]
                general = {"remove": "", "generalise": "[name]" if word.istitle() else "[word]"}.get(s["kind"], f"[{s['kind']}]")
                out += [value[at: s["start"]], general]
                at = s["end"]
            return "".join(out) + value[at:]

        return pd.Series([one(a, b) for a, b in zip(texts, spans)], dtype=object)

    found = findings.filter(F.size("spans") > 0).select(F.col(key).alias("_key"), F.col("spans").alias("_spans"))
    joined = docs.join(found, F.col(key) == F.col("_key"), "left")
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(replace(text, "_spans"))).select(*docs.columns)
