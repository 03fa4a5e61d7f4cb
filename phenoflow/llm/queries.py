"""Ready-made jobs over a folder that holds `documents`, `pages`, `labels` and `benchmark`.

Each takes (spark, folder), reads whole tables and returns one row per document,
page or piece, with short digests of what its operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoflow.llm import decontamination, fingerprints, hard_negatives, language, language_model, lines, near_duplicates, packing, pii, quality, repetitions, rules, sharding

N_SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's content; its folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _not_held_out(parts: int) -> Column:
    """Documents to learn from: one remainder of the id's checksum is held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) != 2


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and revealing words of every document, as counts and spans."""
    found = pii.find_disclosures(_table(spark, folder, "documents"))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in pii.KINDS],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*pii.KINDS))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 40 near equal ones, equal texts together."""
    return sharding.assign_shards(_table(spark, folder, "documents"), N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def surprising_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is rejected."""
    return quality.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels")).withColumn("kept", ~F.col("rejected"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, in pieces that fill sequences of 2048."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer_json())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's text without the lines that its host repeats."""
    pages = _table(spark, folder, "pages").select(
        "page_id", F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1).alias("host"), lines.page_text("html").alias("text")).checkpoint()  # pages are taken apart once, and read three times
    return lines.drop_boilerplate(pages)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by word counts and by the recurrent model."""
    docs = _table(spark, folder, "documents")
    return language_model.score(docs, _not_held_out(7)).select("doc_id", (~_not_held_out(7)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, told by compression with each language's dictionary."""
    docs = _table(spark, folder, "documents")
    samples = language.language_samples(docs.filter(_not_held_out(4)))
    return language.identify(docs, samples).select("doc_id", (~_not_held_out(4)).alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, at 85 hundredths similarity."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document repeats, and how many of its words they cover."""
    found = decontamination.locate(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_distinct(F.transform("matches", lambda m: m["item"]))
    return found.withColumn("n_hit", decontamination.matched_words(F.col("matches"))).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["length"])), F.lit(0)).alias("longest_match"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures, and whether it keeps to the quality rules."""
    judged = rules.apply_rules(_table(spark, folder, "documents"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size("failed") == 0)).alias("kept"), "failed")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and its group of documents that differ from it in a few bits."""
    return fingerprints.fingerprint_groups(_table(spark, folder, "documents"))


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words, the one repeated most often, and digests of all of them."""
    found = repetitions.collapse_runs(docs)
    oftener = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(oftener(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def hard_negatives_of_anchors(vectors: DataFrame) -> DataFrame:
    """For every fiftieth row and each of its positives, the rows of other labels that score nearly as high."""
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 50 == 0)
