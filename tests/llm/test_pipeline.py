import hashlib
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakecart.llm.shingles import shingle_sets
from lakecart.session import checkpoint_root


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    left = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, tables)
        out.write.parquet(f"{tmp_path}/{number}")
        out = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == columns
            docs = out
            left.append(docs.count())
    assert left == sorted(left, reverse=True) and 0.5 * left[0] < left[-1] < left[0]
    texts = [r.text for r in docs.select("text").collect()]
    sets = [s.tobytes() for s in shingle_sets([(t or "").encode() for t in texts]) if len(s)]
    assert len(sets) == len(set(sets))
    assert out.select("sequence_id").distinct().count() < docs.count()


def test_empty_input(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


@pytest.mark.parametrize("stage", ["drop_exact_copies", "drop_near_copies", "drop_benchmark_leaks"])
def test_rows_keep_their_numbers_when_files_are_split_anew(spark, tmp_path, stage):
    # Made-up texts, each in two of the files.
    texts = [" ".join(f"{w}{chr(97 + i)}" for w in "one two three four five six seven eight nine ten".split()) for i in range(12)]
    left = sorted(texts)
    if stage == "drop_benchmark_leaks":
        left = sorted(2 * [t for t in texts if t != texts[7]])
    spark.createDataFrame([(1, texts[7])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    path = f"{tmp_path}/documents.parquet"
    rows = spark.createDataFrame(list(enumerate(texts + texts[::-1])), "doc_id long, text string")
    rows.repartitionByRange(4, "doc_id").write.parquet(path)
    docs = spark.read.parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        kept = getattr(corpus_pipeline, stage)(spark, docs, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(r.text for r in kept.collect()) == left


@pytest.mark.parametrize("stage", ["drop_exact_copies", "drop_near_copies", "drop_benchmark_leaks"])
def test_stages_write_no_copy_of_the_texts(spark, tmp_path, stage):
    # Made-up texts of random words, which no compression makes small.
    texts = [" ".join(hashlib.sha256(b"%d %d" % (i, k)).hexdigest() for k in range(50)) for i in range(200)]
    path = f"{tmp_path}/documents.parquet"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(path)
    spark.createDataFrame([(1, texts[7])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    left = getattr(corpus_pipeline, stage)(spark, spark.read.parquet(path), str(tmp_path)).count()
    assert left == len(texts) - (stage == "drop_benchmark_leaks")
    written = [f for d in set(os.listdir(root)) - before for f in Path(root, d).rglob("*.parquet")]
    assert written and sum(f.stat().st_size for f in written) < 0.3 * sum(f.stat().st_size for f in Path(path).glob("*.parquet"))


def test_rows_that_a_query_repeats_are_judged_one_by_one(spark, tmp_path):
    path = f"{tmp_path}/documents.parquet"
    spark.createDataFrame([(1, "one text"), (2, "another text")], "doc_id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    twice = docs.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))).drop("copy")
    for repeated in (twice, docs.union(docs)):
        kept = corpus_pipeline.drop_exact_copies(spark, repeated, str(tmp_path)).collect()
        assert sorted(r.doc_id for r in kept) == [1, 2]
