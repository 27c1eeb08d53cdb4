"""Lines that many documents share, kept in one document only.

Hashes of lines are range-partitioned and sorted by document, the largest first, and position. Read
in this order, the first occurrence of a line is the one that stays, and the documents are counted as
they change. Documents are dealt into shares, so that a line found everywhere spreads over many
partitions; the firsts of its shares, a handful, then decide for the whole corpus. What comes back
per document is a compressed bitmap of the lines to keep, not its text.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aridity.llm.common import SPACES, documents, stored

#: Shares into which the documents of a line are dealt.
SHARES = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also if ``body`` loops over it."""
    return F.transform(F.array(value), body)[0]


def lines_of(text: Column) -> Column:
    """Lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keep_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shortest: int = 40, fewest: int = 5) -> DataFrame:
    """For each document that loses lines, ``keep``: words of 64 lines as (word, bits), a set
    bit for each line that stays. Words without a loss are left out.

    Lines count as equal when they are so without surrounding white space and with A-Z in
    lower case. Those of at least ``shortest`` characters that at least ``fewest`` documents
    hold stay only in the document with the largest key, there wherever they occur. Rows
    with equal keys are one document; rows with a null key lose nothing and do not count.
    """
    lines = (docs.where(F.col(key).isNotNull())
             .select(F.col(key).alias("doc"), F.posexplode(lines_of(F.col(text))).alias("line", "content"))
             .withColumn("content", F.trim("content", F.lit(SPACES)))
             .where(F.char_length("content") >= shortest)
             .withColumn("content", F.translate("content", string.ascii_uppercase, string.ascii_lowercase)))
    # Stored, as the ranges are found by a pass of their own and the texts should be split once.
    hashes = stored(lines.select(F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2"),
                                 F.pmod(F.xxhash64("doc"), F.lit(SHARES)).alias("share"), "doc", "line"))
    place = ["h1", "h2", "share"]
    stream = Window.partitionBy(*place).orderBy(F.desc("doc"), "line")
    in_order = hashes.repartitionByRange(*place).select(*place, "doc", F.lag("doc").over(stream).alias("before"))
    firsts = in_order.groupBy(*place).agg(
        F.max(F.when(F.col("before").isNull(), F.col("doc"))).alias("doc"),
        F.count_if(~F.col("before").eqNullSafe(F.col("doc"))).alias("n_docs"))
    shared = (firsts.groupBy("h1", "h2").agg(F.sum("n_docs").alias("n_docs"), F.max("doc").alias("keeper"))
              .where(F.col("n_docs") >= fewest)
              .select("h1", "h2", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<bigint>")).alias("share")))
    one = F.lit(1).cast("long")
    return (hashes.join(shared, place).where("doc <> keeper")
            .groupBy("doc", F.expr("line div 64").cast("int").alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", one, F.col("line") % 64)).alias("lost"))
            .groupBy("doc")
            .agg(F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("lost").alias("bits")))).alias("keep"))
            .withColumnRenamed("doc", key))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of a text that its bitmap keeps, all for a null bitmap."""
    by_word = F.map_from_entries(keep)
    words = let(by_word, lambda m: F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys(m))),
                                               lambda w: F.coalesce(m[w], F.lit(-1).cast("long"))))
    stays = lambda bits, i: F.coalesce(F.getbit(F.get(bits, F.floor(i / 64).cast("int")), i % 64), F.lit(1)) == 1
    return F.when(keep.isNull(), lines_of(text)).otherwise(
        let(words, lambda bits: F.filter(lines_of(text), lambda _, i: stays(bits, i))))


def lines_lost(keep: Column) -> Column:
    return F.coalesce(F.aggregate(keep, F.lit(0), lambda n, w: n + 64 - F.bit_count(w["bits"])), F.lit(0))


def without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of lines and lost lines, and a digest of the text that stays."""
    docs = documents(spark, root).select("doc_id", "text")
    return docs.join(keep_bitmaps(docs), "doc_id", "left").select(
        "doc_id", F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        lines_lost(F.col("keep")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join(kept_lines(F.col("text"), F.col("keep")), "\n"), 256).alias("kept_sha256"))
