"""The filtering stages judge every row, whatever its id."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string"


def _left(stage, spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("row_0", F.lit("kept")).withColumn("row_number", F.lit(1))
    left = stage(spark, docs, str(folder))
    assert left.columns == docs.columns
    return sorted((tuple(r)[:2] for r in left.collect()), key=str)


def _prose(seed, n=40):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(3000)], k=n))


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    a, b, c = map(_prose, range(3))
    rows = [(None, a), (7, a), (5, a), (5, a), (5, b), (None, c), (None, c), (9, None), (9, None)]
    assert _left(corpus_pipeline.drop_copies, spark, rows, tmp_path) == sorted(
        [(5, a), (5, b), (None, c), (9, None), (9, None)], key=str)


def test_rows_read_from_files_are_judged_alike(spark, tmp_path):
    a, b = map(_prose, range(2))
    rows = [(5, a), (5, a), (5, b), (None, a), (9, None), (9, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents")
    left = corpus_pipeline.drop_copies(spark, spark.read.parquet(f"{tmp_path}/documents"), str(tmp_path))
    assert left.columns == ["doc_id", "text"]
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(5, a), (5, b), (9, None), (9, None)], key=str)


def test_benchmark_passages_go_without_their_namesakes(spark, tmp_path):
    item, clean = _prose(3), _prose(4)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, item), (1, item), (1, clean), (None, clean)]
    assert _left(corpus_pipeline.drop_contaminated, spark, rows, tmp_path) == sorted([(1, clean), (None, clean)], key=str)


def test_secrets_are_masked_with_or_without_a_length(spark, tmp_path):
    rows = [(1, "my password = Xk93hfLq02mmZ and more"), (2, None), (2, "")]  # a made-up password
    docs = spark.createDataFrame(rows, SCHEMA)
    want = [(1, "my [secret] and more"), (2, ""), (2, None)]
    assert sorted(map(tuple, corpus_pipeline.mask_secrets(spark, docs, "").collect()), key=str) == want
    sized = corpus_pipeline.mask_secrets(spark, docs.withColumn("n_chars", F.lit(36)), "")
    assert {(r["text"], r["n_chars"]) for r in sized.collect()} == {(t, None if t is None else len(t)) for _, t in want}
