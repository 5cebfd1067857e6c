import os

import numpy as np
from pyspark.sql import functions as F

from lakecart.llm.toxicity import fit_ordinal, fit_severity, with_severity
from lakecart.session import Workspace


def test_held_out_labels_are_predicted(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").dropDuplicates(["doc_id"])
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = fit_severity(docs, labels.where(~held_out), Workspace(spark, "toxicity"))
    got = with_severity(docs, model).join(labels.where(held_out), "doc_id").select(F.col("toxic_chance") >= 0.5, labels.toxic).collect()
    hit = sum(a and b for a, b in got)
    # About a tenth of the texts labelled toxic hold no toxic word at all.
    assert hit / sum(b for _, b in got) > 0.88
    assert hit / sum(a for a, _ in got) > 0.95


def test_odd_rows(spark):
    # Made-up insults; grades follow from how many kinds of them a text holds.
    mean = ["grumbo", "snarfle", "blurgh"]
    rows = [(i, f"plain words number {i % 7} here") for i in range(60)] + [
        (100 + i, "some words and " + " ".join(mean[: 1 + i % 3])) for i in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(7, None, ""), (None, "", ""), (500, " ".join(mean) * 1000, "")],
                                 "doc_id long, text string, severity string")
    labels = spark.createDataFrame([(i, int(i >= 100)) for i, _ in rows] * 2 + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_severity(docs, labels, Workspace(spark, "toxicity"))
    got = {(r.doc_id, r.severity) for r in with_severity(docs, model).collect()}
    severity = dict(got)
    assert severity[0] < 0.5 < severity[100] < severity[102]
    assert (None, 0.0) in got and (7, 0.0) in got
    assert list(model.cuts) == sorted(model.cuts)
    none = fit_severity(docs, labels.where("toxic = 0"), Workspace(spark, "toxicity"))
    assert {r.toxic for r in with_severity(docs, none).collect()} == {False}
    assert with_severity(docs.limit(0), model).count() == 0


def test_fit_recovers_ordered_thresholds():
    rng = np.random.default_rng(1)
    has = rng.random((4000, 3)) < 0.5
    row, column = np.nonzero(has)
    score = has @ np.array([2.0, -1.0, 0.0]) + rng.logistic(size=4000)
    weights, cuts = fit_ordinal(row, column, np.digitize(score, [0.0, 1.5]), 3, penalty=0.0)
    assert np.allclose(weights, [2, -1, 0], atol=0.25) and np.allclose(cuts, [0, 1.5], atol=0.25)
