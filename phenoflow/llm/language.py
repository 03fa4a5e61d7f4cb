"""Tells a text's language by how well each language's dictionary compresses it.

For each language, a bounded sample of labelled texts becomes a raw-content
zstandard dictionary.  A text is compressed, in pieces that cover it whole, with
every dictionary; the smallest output names its language.  The score is the
margin over the second smallest, and a text with a narrow margin is rejected.

A text that is null or has no letter gets `und`, score 0, and is rejected.  Equal
sizes go to the language that comes first in the alphabet.  Without a labelled
text every language is `und`.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts sampled for each language, and characters taken of each.
SAMPLE_TEXTS = 64
SAMPLE_CHARS = 1500
#: Characters compressed at once, so that the dictionary tells in long texts too.
PIECE = 2000
#: Relative margins below this are rejected.
NARROW = 0.01


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> dict[str, bytes]:
    """Pieces of up to SAMPLE_TEXTS texts of each language; texts and places in them are drawn by the hash of the key."""
    usable = labelled.select(key, text, lang).filter(F.col(lang).isNotNull() & (F.length(text) > 0))
    ranked = usable.select(F.col(lang).alias("_lang"), F.col(key).alias("_key"), F.xxhash64(key).alias("draw"), F.pmod(F.xxhash64(key, F.lit(1)), F.lit(64)).alias("part"))
    # each of 64 parts of a language keeps its own first few, so no task ranks a whole language
    first = lambda df, *by: df.withColumn("n", F.row_number().over(Window.partitionBy(*by).orderBy("draw", "_key"))).filter(F.col("n") <= SAMPLE_TEXTS)
    chosen = first(first(ranked, "_lang", "part"), "_lang").select("_key", "draw")
    start = (F.pmod(F.xxhash64(key, F.lit(2)), F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1) + 1).cast("int")
    rows = (
        usable.join(F.broadcast(chosen), F.col(key) == F.col("_key"))
        .select(lang, F.col(text).substr(start, F.lit(SAMPLE_CHARS)).alias("sample"), "draw").orderBy(lang, "draw", "sample").select(lang, "sample").collect())
    texts: dict[str, list[str]] = {}
    for name, sample in rows:
        texts.setdefault(name, []).append(sample)
    return {name: "\n".join(found).encode() for name, found in sorted(texts.items())}


def identify(docs: DataFrame, samples: dict[str, bytes], text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: (key, lang_pred, score, rejected)."""

    def predict(batches):
        params = zstandard.ZstdCompressionParameters.from_level(
            3, window_log=17, hash_log=15, chain_log=15, min_match=4, write_content_size=False, write_checksum=False)
        coders = []
        for sample in samples.values():
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=params)
            coders.append(zstandard.ZstdCompressor(dict_data=words, compression_params=params))
        names = list(samples)
        for batch in batches:
            best, scores = [], []
            for value in batch.column(1):
                whole = value.as_py()
                if not names or not whole or not any(map(str.isalpha, whole)):
                    best.append("und")
                    scores.append(0.0)
                    continue
                pieces = [whole[i: i + PIECE].encode() for i in range(0, len(whole), PIECE)]
                sizes = [sum(len(c.compress(p)) for p in pieces) for c in coders]
                order = sorted(range(len(names)), key=lambda i: (sizes[i], i))
                best.append(names[order[0]])
                scores.append(1 - sizes[order[0]] / sizes[order[1]] if len(order) > 1 else 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["key", "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(key, text).mapInArrow(predict, f"key {kind}, lang_pred string, score double")
    return found.withColumnRenamed("key", key).withColumn("rejected", F.col("score") < NARROW)
