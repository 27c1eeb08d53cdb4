"""The corpus pipeline on the small dirty tables."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import table_dir


def test_stages_take_effect_and_keep_the_columns(spark):
    root = table_dir("odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.common.stored(stage(spark, docs, root))
        assert docs.columns == columns
        kept[name] = docs.select("doc_id").distinct().count()
    assert docs.where("text is null").count() == 0
    texts = docs.select("doc_id", "text").distinct()
    assert texts.count() == texts.select("text").distinct().count()
    assert kept["language"] > kept["copies"] >= kept["near copies"] >= kept["mix"] > 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert last.where("size(ids) <> n_tokens or n_tokens = 0").count() == 0
