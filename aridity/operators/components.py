"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aridity.session import shared_folder


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each ``node`` with the smallest node of its ``component``. ``links`` has ``a`` and ``b``.

    In each round a node takes the smallest label among its neighbours and then that label's own
    label, so distances shrink by half and long chains need few rounds. Every round is written to
    the shared folder: plans stay short, and a lost executor repeats one round at most.
    """
    both = _written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                    .filter("a <> b").distinct())
    labels = _written(nodes.select("node").distinct().withColumn("component", F.col("node")))
    while True:
        around = (both.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_near")))
        nearer = labels.join(around, "node", "left").select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_via"))
        jump = labels.select(F.col("node").alias("_via"), "component")
        moved = _written(nearer.join(jump, "_via").select("node", "component", "_old"))
        labels = moved.select("node", "component")
        if moved.filter("component <> _old").isEmpty():
            return labels


def _written(df: DataFrame) -> DataFrame:
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
