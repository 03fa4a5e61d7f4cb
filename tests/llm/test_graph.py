import random

from pyspark.sql import functions as F

from phenoflow.llm.graph import components


def test_size_estimates_do_not_grow_with_the_passes(spark):
    nodes = list(range(600))
    random.Random(1).shuffle(nodes)
    found = components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long"))  # one long chain
    assert found.agg(F.count("*"), F.max("component")).first() == (600, 0)
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000
