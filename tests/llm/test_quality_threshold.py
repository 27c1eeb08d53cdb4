"""The rejection threshold of document quality."""

from __future__ import annotations

from aridity.llm import quality
from tests.conftest import table_dir


def test_threshold_counts_all_good_documents(spark):
    docs = spark.read.parquet(f"{table_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{table_dir('sf0.1')}/labels.parquet")
    statistics = quality.measured(docs)
    forest = quality.fit_quality(statistics, labels, rows=400)
    good = (quality.quality_verdicts(statistics, forest).where("not base_failed")
            .join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id"))
    n, lost = good.count(), good.where("not kept").count()
    assert 0.001 * n < lost <= 0.002 * n
