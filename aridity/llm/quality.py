"""Document quality: rule statistics, hard limits, and an isolation forest over the rest.

The forest cuts random samples of good documents by random values of random statistics.
Unusual documents end up alone after few cuts, so a short mean path marks an anomaly. How short is
too short is read off labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.llm.common import blocks, documents, hashed_spans, mixed, shingles, stored, word_spans

SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_IS_SIGN = np.isin(np.arange(256), [ord(c) for c in "!\"'()+-/:;=?@[\\]^_`{}~0123456789" + SYMBOLS])
_IS_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_signs", "n_capitals")


def _repeats(texts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code whether it comes again in its text, and whether it came before."""
    keys = codes ^ mixed(texts.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[:-1]] = same
    before[order[1:]] = same
    return again, before


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The STATISTICS of a block of texts, one row per text."""
    n = len(offsets) - 1
    per_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    starts, ends, first = word_spans(data, offsets)
    chars = np.concatenate([[0], np.cumsum(_BEGINS_CHARACTER[data])])
    word_text = np.repeat(np.arange(n), np.diff(first))
    word_chars = np.bincount(word_text, chars[ends] - chars[starts], n)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(breaks + 1, offsets[:-1])
    line_starts = line_starts[line_starts < len(data)]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)],
                           offsets[line_text + 1])
    inked = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[inked], line_ends[inked], line_text[inked]
    _, old = _repeats(line_text, hashed_spans(data, line_starts, line_ends))

    windows, begin = shingles(hashed_spans(data, starts, ends), first)
    again, before = _repeats(np.repeat(np.arange(n), np.diff(begin)), windows)
    covered = np.zeros(len(starts) + 1, np.int64)
    repeated = (again | before).nonzero()[0]
    at = repeated + np.repeat(first[:-1] - begin[:-1], np.diff(begin))[repeated]
    np.add.at(covered, at, 1)
    np.add.at(covered, np.minimum(at + 5, len(starts)), -1)
    covered = np.cumsum(covered)[:-1] > 0
    return np.column_stack([np.diff(first), word_chars, per_text(_IS_SYMBOL[data]),
                            np.bincount(line_text, old, n), np.bincount(word_text, covered, n),
                            per_text(_IS_SIGN[data]), per_text(_IS_CAPITAL[data])])


def rule_statistics(text: Column) -> Column:
    """Struct of counts of each whole text, all 0 for null: words, characters in words,
    symbols, lines that repeat an earlier one, words in five-word runs found twice, digits and
    signs beyond full stop and comma, and capitals."""
    @F.arrow_udf(", ".join(f"{s} long" for s in STATISTICS))
    def count(texts: pa.Array) -> pa.Array:
        found = [_statistics(data, offsets) for _, data, offsets in blocks(texts)]
        found = np.vstack(found or [np.zeros((0, len(STATISTICS)))]).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], STATISTICS)

    return count(text)


def features(counts: np.ndarray) -> np.ndarray:
    """Characters, symbols, signs and capitals per word. Repetition has its own hard limit:
    a text that repeats a line is rare, but no worse for it."""
    words, chars, symbols, _, _, signs, capitals = counts.astype(float).T
    return np.log1p(np.column_stack([chars, symbols, signs, capitals]) / np.maximum(words, 1)[:, None])


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays over (tree, node): statistic and value of the cut, and depth at leaves."""

    column: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    threshold: float = np.inf

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, 0 to 1: the shorter its mean path, the higher."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for column, value, depth in zip(self.column, self.value, self.depth, strict=True):
            node = np.zeros(len(x), np.int64)
            while (inner := column[node] >= 0).any():
                right = x[rows, np.maximum(column[node], 0)] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return 2.0 ** (-total / len(self.column) / _mean_path(SAMPLE))


SAMPLE = 256


def _mean_path(n: int) -> float:
    """Mean path to a row among ``n`` in a random tree."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(normal: np.ndarray, all_rows: np.ndarray, trees: int = 100,
                seed: int = 11) -> IsolationForest:
    """Trees over samples of ``SAMPLE`` normal rows each. Cuts fall anywhere in the range of
    all rows, so regions without normal rows are cut off early, however many odd rows
    crowd there."""
    rng, deepest = np.random.default_rng(seed), int(np.log2(SAMPLE))
    shape = trees, 2 ** (deepest + 1) - 1
    column, value, depth = np.full(shape, -1), np.zeros(shape), np.zeros(shape)

    def cut(tree: int, node: int, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        level = int(np.log2(node + 1))
        wide = np.flatnonzero(high > low)
        if level == deepest or len(rows) < 2 or not len(wide):
            depth[tree, node] = level + _mean_path(len(rows))
            return
        k = column[tree, node] = rng.choice(wide)
        v = value[tree, node] = rng.uniform(low[k], high[k])
        at = np.arange(len(low)) == k
        cut(tree, 2 * node + 1, rows[rows[:, k] < v], low, np.where(at, v, high))
        cut(tree, 2 * node + 2, rows[rows[:, k] >= v], np.where(at, v, low), high)

    for tree in range(trees):
        rows = normal[rng.choice(len(normal), min(SAMPLE, len(normal)), replace=False)]
        cut(tree, 0, rows, all_rows.min(axis=0), all_rows.max(axis=0))
    return IsolationForest(column, value, depth)


def anomaly(forest: IsolationForest) -> Column:
    """The forest's score of each row of STATISTICS."""
    @F.arrow_udf("double")
    def score(*counts: pa.Array) -> pa.Array:
        return pa.array(forest.scores(features(np.column_stack([c.to_numpy() for c in counts]))))

    return score(*STATISTICS)


def calibrated(forest: IsolationForest, good: DataFrame, lost: float = 0.002) -> IsolationForest:
    """The forest with the lowest threshold that rejects at most the share ``lost`` of all good
    rows, to a hundred-thousandth of them. Without good rows it rejects nothing."""
    limit = good.select(anomaly(forest).alias("score")).agg(F.percentile_approx("score", 1 - lost, 100_000)).first()[0]
    return forest if limit is None else replace(forest, threshold=limit + 1e-9)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the STATISTICS of every document."""
    return docs.select("doc_id", rule_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")


def fit_quality(statistics: DataFrame, labels: DataFrame, rows: int = 8000) -> IsolationForest | None:
    """Forest grown on about ``rows`` labelled documents, chosen by a hash of their id, with a
    threshold from all labelled ones; None without any. ``statistics`` is as ``measured`` gives it.
    Documents that fail the hard limits take no part."""
    known = labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003
    labelled = statistics.where(~fails_limits()).join(known, "doc_id")
    sample = labelled.where(chosen).orderBy("doc_id").toPandas()
    if not len(sample):
        return None
    x, good = features(sample[list(STATISTICS)].to_numpy()), sample["quality"].to_numpy() == 1
    return calibrated(grow_forest(x[good] if good.any() else x, x), labelled.where("quality = 1"))


def fails_limits() -> Column:
    """Under 10 words, or more than a fifth of them in repeated runs."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def quality_verdicts(statistics: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """``statistics`` with ``base_failed`` (the hard limits), ``anomaly`` (the forest's score) and
    ``kept``: neither failed nor an anomaly."""
    score = anomaly(forest) if forest else F.lit(0.0)
    limit = forest.threshold if forest else 1.0
    return (statistics.withColumn("base_failed", fails_limits()).withColumn("anomaly", score)
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict on every document, calibrated on the labelled ones. Texts are read once; their
    statistics are stored, and everything else works on those."""
    statistics = stored(measured(documents(spark, root)))
    forest = fit_quality(statistics, spark.read.parquet(f"{root}/labels.parquet"))
    return quality_verdicts(statistics, forest)
