"""Which documents the language stage of the corpus pipeline keeps."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import table_dir


def test_without_known_languages_all_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "Plain words.", None), (2, "12 34 !", None), (3, None, None), (4, "Été", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.in_a_language(spark, docs, "").collect()) == [1, 4]


def test_texts_evenly_in_several_languages_stay(spark):
    docs = spark.read.parquet(f"{table_dir('odd')}/documents.parquet").select("doc_id", "text", "lang")
    parts = (docs.where("lang is not null and length(text) >= 3000").groupBy("lang")
             .agg(F.substring(F.min("text"), 1, 3000).alias("text")).orderBy("lang").collect())
    assert len(parts) >= 3
    several = spark.createDataFrame([(-1, "\n".join(p["text"] for p in parts), None)], docs.schema)
    kept = corpus_pipeline.in_a_language(spark, docs.union(several), "")
    assert kept.where("doc_id = -1").count() == 1
