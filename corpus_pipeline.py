"""From raw documents to token ids: language, copies, near copies, mix and tokens.

``run`` applies the stages in order. Each one is written as Parquet to the shared folder and
read back, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.llm import bpe, common, exact_dedup, language, mixing, near_duplicates

#: Least mean probability of the best language of each stretch of a text.
LEAST_CERTAINTY = 0.4


def _by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """A join on ``doc_id`` that never broadcasts the ids, as they grow with the corpus."""
    return docs.join(ids.hint("merge"), "doc_id", how)


def in_a_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one or more recognised languages: not those without letters, nor those that
    look like none of the languages. Where no document names its language, all with letters stay."""
    certainty = language.certainty_of(F.col("text"), language.fit_languages(docs))
    return docs.where(certainty >= LEAST_CERTAINTY)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id."""
    copies = exact_dedup.exact_duplicates(docs).where("not kept")
    return _by_id(docs, copies.select("doc_id"), "left_anti")


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest id."""
    copies = near_duplicates.near_duplicates(docs).where("class_id <> doc_id")
    return _by_id(docs, copies.select("doc_id"), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their shares."""
    copies = mixing.mixed_copies(docs).groupBy("doc_id").agg(F.min("copies").alias("_copies"))
    return (_by_id(docs, copies, "left")
            .withColumn("_copies", F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)))))
            .select(docs.columns))


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as token ids, for training; the text can be decoded from them. Columns called like
    the new ones, ``ids`` and ``n_tokens``, give way to them."""
    rest = [c for c in docs.columns if c not in ("text", "n_chars", "ids", "n_tokens")]
    return (docs.select(*rest, bpe.token_ids(F.col("text"), bpe.vocabulary_source()).alias("ids"))
            .withColumn("n_tokens", F.size("ids")))


STAGES = [("language", in_a_language), ("copies", without_copies), ("near copies", without_near_copies),
          ("mix", mixed), ("tokens", tokenized)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    docs = common.documents(spark, root)
    for _, stage in STAGES:
        docs = common.stored(stage(spark, docs, root))
    return docs
