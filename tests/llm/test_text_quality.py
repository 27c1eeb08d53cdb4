"""The n-gram classifier on made-up texts and on held-out labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from aridity.llm import text_quality as quality
from aridity.llm.common import blocks
from tests.conftest import table_dir


def test_ngrams_stay_inside_their_text():
    """Each text of a block has the places that it has alone."""
    texts = [None, "", "a", "ab", "abc", "rain rain rain", "é é", "  ", "x y\nx y", "word " * 50]
    (_, data, offsets), = blocks(pa.array(texts))
    found, begin = quality.ngrams(data, offsets)
    for k, text in enumerate(texts):
        alone = list(blocks(pa.array([text])))
        want = quality.ngrams(*alone[0][1:])[0] if alone else []
        assert np.array_equal(found[begin[k]:begin[k + 1]], want)
    assert len(set(found[begin[4]:begin[5]])) == 1


def test_dual_descent_reaches_the_least_loss():
    """No small change of the weights lowers hinge loss plus half their squared length."""
    rng = np.random.default_rng(3)
    texts = [np.unique(rng.integers(0, 60, 12)).astype(np.int32) + 40 * (i % 4 == 0) for i in range(60)]
    good = np.arange(60) % 4 != 0
    ratios = quality.log_count_ratios(texts, good)
    weights, bias = quality.support_vectors(texts, good, passes=400)
    used = np.flatnonzero(weights)
    cost = np.where(good, 30 / good.sum(), 30 / (~good).sum())
    values = np.zeros((60, quality.PLACES))
    for row, t in zip(values, texts):
        row[t] = ratios[t] / np.sqrt(len(t))

    def loss(w, b):
        return (w @ w + b * b) / 2 + cost @ np.maximum(0, 1 - np.where(good, 1, -1) * (values @ w + b))

    best = loss(w := np.divide(weights, ratios, out=np.zeros_like(weights), where=ratios != 0), bias)
    for _ in range(40):
        step = np.zeros(quality.PLACES)
        step[used] = rng.normal(0, 0.01, len(used))
        assert loss(w + step, bias + rng.normal(0, 0.01)) > best - 1e-4


def test_held_out_documents_are_judged_as_labelled(spark):
    root = table_dir("sf0.1")
    scored = quality.scored_documents(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right = {r["quality"]: r["share"] for r in scored.where("held_out").groupBy("quality")
             .agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("share")).collect()}
    assert right[1] > 0.98 and right[0] > 0.94


def test_tables_without_a_choice_of_labels(spark):
    docs = spark.createDataFrame([(1, "a made up text", 7), (2, None, 7)], "doc_id long, text string, quality int")
    labels = lambda *values: spark.createDataFrame([(1, v) for v in values], "doc_id long, quality int")
    assert quality.fit_quality(docs, labels()) == quality.fit_quality(docs, labels(None, 3)) == 0.5
    assert quality.fit_quality(docs, labels(1)) == 1.0
    assert docs.select(quality.quality_score(F.col("text"), 1.0).alias("s")).where("s = 1").count() == 2
    model = quality.train([np.array([1, 2], np.int32), np.array([3], np.int32)] * 4, np.array([True, False] * 4))
    scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()]
    assert all(0 <= s <= 1 for s in scores)
