"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a table that the next one
works on; the folder holds the tables `labels` and `benchmark`.  All stages but
the last return documents with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoflow.llm import decontamination, lines, near_duplicates, packing, quality, queries


def trusted_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out documents that a model of trusted text finds surprising."""
    judged = quality.judge(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rejected = judged.filter("rejected").select(F.col("doc_id").alias("_rejected"))
    return docs.join(rejected, F.col("doc_id") == F.col("_rejected"), "left_anti")


def site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that a source repeats in many of its documents."""
    cleaned = lines.drop_boilerplate(docs, host="source")
    if "n_chars" in docs.columns:
        shorter = F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", shorter.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out documents that repeat a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into pieces that fill training sequences."""
    return packing.pack(docs, queries.tokenizer_json())


STAGES = [
    ("quality classifier", trusted_quality),
    ("line dedup", site_lines),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written as Parquet and read again."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    out = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder.rstrip("/")).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
