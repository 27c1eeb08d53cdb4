"""Mixing sources to target shares by entropy balancing.

Each document gets a rate, its expected number of copies. Among all rates that give every
source its target number of words, entropy balancing takes those nearest to one copy each
(in relative entropy, none above the limit). They have the form ``exp(tilt * size)`` with one
tilt per source, the solution of a convex dual, which Newton steps find from sums per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aridity.llm.common import documents, stored

MOST_COPIES = 3
#: Documents of one source and size that are numbered together.
NUMBERED_TOGETHER = 1000
#: Offsets tried when rounding the rates of a source.
PHASES = 8


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def in_name_order(sources: DataFrame) -> DataFrame:
    """``sources`` with ``place``, counted from 0 in order of ``source``, null last.

    The sort spreads over many partitions. Only one count per partition meets in one task.
    """
    in_partition = 33  # Bits of the ids below that number the rows of a partition.
    ordered = stored(sources.orderBy(F.col("source").asc_nulls_last())
                     .withColumn("row", F.monotonically_increasing_id()))
    partition = F.shiftright("row", in_partition)
    before = W.orderBy("partition").rowsBetween(W.unboundedPreceding, -1)
    counts = (ordered.groupBy(partition.alias("partition")).agg(F.count("*").alias("n"))
              .select("partition", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    return (ordered.withColumn("partition", partition).join(counts, "partition")
            .withColumn("place", F.col("earlier") + F.col("row").bitwiseAND(F.lit((1 << in_partition) - 1)))
            .drop("row", "partition", "earlier"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Target number of words per source (``source``, ``size``: one row per size and source,
    ``n`` documents each).

    Sources in order of their names, null last, take the weights in turn and share the sum
    of all sizes. A source gets ``MOST_COPIES`` times its words at most; the others share
    what is left over. Sources may be as many as web hosts: the share of one unit of weight
    rises in a few rounds, each one sum over all sources, until no further source is full.
    """
    total = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sources = stored(in_name_order(total).select(
        "source", "source_size", F.array(*map(F.lit, weights))[F.col("place") % len(weights)].alias("weight")))
    most = MOST_COPIES * F.col("source_size")
    share, n_full = 0.0, -1
    while True:
        full = most <= F.lit(share) * F.col("weight")
        found = sources.agg(F.count_if(full).alias("n_full"), F.sum("source_size").alias("words"),
                            F.sum(F.when(full, most).otherwise(0)).alias("taken"),
                            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight")).first()
        if found["n_full"] == n_full or not found["weight"]:
            break
        n_full, share = found["n_full"], (found["words"] - found["taken"]) / found["weight"]
    return sources.select("source", "source_size",
                          F.least(most.cast("double"), F.lit(share) * F.col("weight")).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(F.lit(50.0), tilt * size)))


def tilts(sizes: DataFrame, targets: DataFrame, error: float = 1e-6, most_steps: int = 60) -> DataFrame:
    """``targets`` with the ``tilt`` that brings each source to its target.

    A Newton step works on the logarithm of a source's words; where it leaves the range that
    is known to hold the solution, the middle of the range is taken. Each step is one grouped
    sum over sizes; its small result is written to the shared folder. Sums are decimal, so
    they do not depend on the order in which rows arrive, and runs repeat.
    """
    exact = lambda amount: F.sum(amount.cast("decimal(38,9)")).cast("double")
    # At the upper end even a document of one word reaches the limit; at the lower one
    # none keeps a measurable rate.
    state = stored(targets.where("source_size > 0").select(
        "*", F.lit(0.0).alias("tilt"), F.lit(-50.0).alias("low"), F.lit(2.0).alias("high"), F.lit(1.0).alias("gap")))
    for _ in range(most_steps):
        size, rate = F.col("size"), F.col("rate")
        mass = F.col("n") * size * rate
        slope = F.when(rate < MOST_COPIES, mass * size).otherwise(0.0)
        sums = (sizes.withColumnRenamed("source", "of").join(state, F.col("of").eqNullSafe(F.col("source")))
                .withColumn("rate", _rate(F.col("tilt"), size))
                .groupBy("source", "source_size", "target", "tilt", "low", "high")
                .agg(exact(mass).alias("mass"), exact(slope).alias("slope")))
        over = F.col("mass") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + F.log(F.col("target") / F.nullif("mass", F.lit(0.0))) * F.col("mass") / F.nullif("slope", F.lit(0.0))
        gap = F.abs(F.col("mass") / F.col("target") - 1)
        state = stored(
            sums.withColumns({"gap": gap, "newton": newton, "low": low, "high": high})
            .withColumn("tilt", F.when(F.col("gap") <= error, F.col("tilt"))
                        .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "source_size", "target", "tilt", "low", "high", "gap"))
        if (state.agg(F.max("gap")).first()[0] or 0) <= error:
            break
    return state


def mixed_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``copies`` of each row that bring the sources to their targets, with its ``size`` in
    words, ``source_size`` and ``target``.

    Rates are rounded so that the copies of a source, largest documents first, never stray
    from the sum of their rates by more than one; of ``PHASES`` such roundings the one that
    comes nearest to the target counts. Rows without words stay once. Runs repeat.
    """
    rows = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), n_words(F.col(text)).alias("size")))
    sizes = stored(rows.groupBy("source", "size").agg(F.count("*").alias("n")))
    targets = source_targets(sizes)
    solved = tilts(sizes, targets)
    before = W.partitionBy("source").orderBy(F.desc("size")).rowsBetween(W.unboundedPreceding, -1)
    rates = (sizes.withColumnRenamed("source", "of")
             .join(targets.select("source", "source_size", "target")
                   .join(solved.select(F.col("source").alias("s"), "tilt"), F.col("source").eqNullSafe(F.col("s")), "left"),
                   F.col("of").eqNullSafe(F.col("source")))
             .withColumn("rate", F.when(F.col("size") == 0, 1.0).otherwise(_rate(F.col("tilt"), F.col("size"))))
             .withColumn("start", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(before), F.lit(0.0)))
             .select("of", F.col("size").alias("of_size"), "n", "source_size", "target", "rate", "start"))
    group = F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / NUMBERED_TOGETHER))
    # A large group is numbered in parts, each from a place of its own.
    start = F.when(F.col("group") == 0, F.col("start") % 1).otherwise(
        F.pmod(F.xxhash64("source", "size", "group"), F.lit(1000)) / 1000)
    place = F.row_number().over(W.partitionBy("source", "size", "group").orderBy("key"))
    numbered = stored(
        rows.join(rates, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")))
        .withColumn("group", group).withColumn("start", start).withColumn("place", place)
        .select("key", "source", "size", "source_size", "target", "rate", "start", "place"))

    def copies(phase: Column) -> Column:
        up_to = lambda place: F.floor(F.col("start") + phase + place * F.col("rate") + 1e-9)
        return F.when(F.col("size") == 0, 1).otherwise(up_to(F.col("place")) - up_to(F.col("place") - 1))

    phases = [i / PHASES for i in range(PHASES)]
    miss = [F.struct(F.abs(F.sum(F.col("size") * copies(F.lit(p))) - F.first("target")).alias("miss"),
                     F.lit(p).alias("phase")) for p in phases]
    best = numbered.groupBy(F.col("source").alias("of")).agg(F.array_min(F.array(*miss))["phase"].alias("phase"))
    return (numbered.join(best, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("key").alias(key), "size", "source_size", "target",
                    copies(F.col("phase")).cast("int").alias("copies")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    return mixed_copies(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
