from pyspark.sql import functions as F

from phenoflow.llm import quality


def test_the_model_learns_from_every_trusted_document_but_the_fifth_kept_apart(spark, monkeypatch):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    learnt, fit = [], quality.fit
    monkeypatch.setattr(quality, "fit", lambda trusted, text: learnt.append(trusted.count()) or fit(trusted, text))
    assert quality.judge(docs, labels).count() == 8000
    apart = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(quality.HELD_OUT)) == 0
    assert learnt == [docs.filter(~apart).count()]


def test_trusted_texts_are_found_without_sending_all_ids_to_every_task(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "doc_id long, text string")
    found = quality.texts_of(docs, spark.createDataFrame([(2,), (3,)], "_key long"), "doc_id")
    assert [tuple(r) for r in found.collect()] == [(2, "b")]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
