from phenoflow.llm import near_duplicates


def test_few_copies_are_taken_out_without_moving_the_texts(spark, capsys):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"end{i}"]) if i < 3 else " ".join(f"{w}x{i}" for w in words)) for i in range(9)]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    kept.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, *range(3, 9)]
