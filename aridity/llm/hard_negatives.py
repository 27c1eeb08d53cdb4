"""Hard negatives: vectors of another label that score just below an anchor's own positives.

Every vector keeps its angles to a few reference directions. By the triangle inequality, two vectors
whose angles to one reference are a and b lie between |a - b| and a + b apart, so each pair has a
cosine interval; times the norms, and rounded outward, it bounds the pair's score. Vectors near each
other are searched in windows, and only windows whose bounds overlap the scores still wanted are
scored, in whole numbers.

Anchors meet all vectors in a grid of anchor blocks and vector shards of bounded size. Each cell of
the grid returns its few best, which are then ranked per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aridity.llm.common import stored

#: Components are multiplied by this and rounded down before scoring.
SCALE = 256
REFERENCES = 16
#: Vectors in a shard and anchors in a block, about.
SHARD, BLOCK = 131_072, 131_072
LEAST_SHARDS = 16
WINDOW, ANCHORS = 512, 256
NO_LIMIT = 2**62


def coded(vectors: DataFrame) -> DataFrame:
    """``id``, ``label`` and the whole-number ``code`` of each vector that has a label and only
    finite components."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    most = float(2**31 - 1)
    code = F.transform(number, lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(most)), F.lit(-most))).cast("int"))
    return (vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select("id", F.col("label").cast("long").alias("label"), code.alias("code")))


def _directions(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and norms; a zero vector points nowhere."""
    norms = np.sqrt((codes.astype(float) ** 2).sum(axis=1))
    return codes / np.maximum(norms, 1)[:, None], norms


def _matrix(codes: pa.Array, width: int) -> np.ndarray:
    """One row per vector; vectors of another length are padded with zeros or cut."""
    sizes = codes.value_lengths().to_numpy()
    out = np.zeros((len(codes), width), np.int64)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = at < width
    out[np.repeat(np.arange(len(codes)), sizes)[inside], at[inside]] = codes.flatten().to_numpy()[inside]
    return out


def angles(code: Column, references: np.ndarray) -> Column:
    """Angle of each vector to every reference direction; a right angle for a zero vector."""
    @F.arrow_udf("array<float>")
    def measure(codes: pa.Array) -> pa.Array:
        directions, _ = _directions(_matrix(codes, references.shape[1]))
        found = np.arccos(np.clip(directions @ references.T, -1, 1)).astype(np.float32)
        ends = np.arange(len(found) + 1, dtype=np.int32) * len(references)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    return measure(code)


def score_bounds(anchors: tuple[np.ndarray, np.ndarray], low: np.ndarray, high: np.ndarray,
                 shortest: np.ndarray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible score of each anchor (``angles, norms``) with any vector of each
    window, given the windows' ranges of angles and norms. Rounding never makes them too narrow."""
    own, norms, slack = anchors[0][:, None], anchors[1][:, None], 1e-5
    nearest = np.maximum(np.maximum(low[None] - own, own - high[None]), 0).max(axis=2) - slack
    farthest = np.minimum(own + high[None], 2 * np.pi - own - low[None]).min(axis=2) + slack
    top, bottom = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
    most = norms * np.where(top > 0, longest, shortest) * top
    least = norms * np.where(bottom > 0, shortest, longest) * bottom
    margin = 1 + 1e-9 * norms * longest
    return least - margin, most + margin


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Indices of the ``n`` best of each query: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < n]


def search(anchors: dict[str, np.ndarray], vectors: dict[str, np.ndarray], ranges: np.ndarray,
           n: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each wanted range (rows of anchor, key, least and largest score) its ``n`` best vectors:
    index of the range, index of the vector, score."""
    nearest = vectors["angles"].argmin(axis=1)
    order = np.lexsort((vectors["angles"][np.arange(len(nearest)), nearest], nearest))
    begin = np.arange(0, len(order), WINDOW)
    spans = [f.reduceat(vectors[name][order], begin) for name in ("angles", "norms") for f in (np.minimum, np.maximum)]
    widest = anchors["norms"].max(initial=0) * vectors["norms"].max(initial=0)
    # Sums of products up to these sizes are exact in floating point.
    exact = np.float32 if widest < 2**24 else np.float64 if widest < 2**53 else np.int64
    codes, own_codes = vectors["codes"][order].astype(exact), anchors["codes"].astype(exact)
    ids, labels = vectors["ids"][order], vectors["labels"][order]
    by_place = np.lexsort((ranges[:, 0], anchors["angles"].argmin(axis=1)[ranges[:, 0]]))
    out = []
    for first in range(0, len(ranges), ANCHORS):
        chosen = by_place[first:first + ANCHORS]
        anchor, _, least, largest = ranges[chosen].T
        low, high = score_bounds((anchors["angles"][anchor], anchors["norms"][anchor]), *spans)
        worst = least.copy()  # a vector must score this at least to be among the best so far
        query, found, scores = (np.zeros(0, np.int64) for _ in range(3))
        for w in np.argsort(-high.max(axis=0), kind="stable"):
            open_ = np.flatnonzero((high[:, w] >= worst) & (low[:, w] <= largest))
            if not len(open_):
                continue
            rows = slice(begin[w], begin[w] + WINDOW)
            s = own_codes[anchor[open_]] @ codes[rows].T
            a = anchor[open_]
            hit = ((s >= worst[open_, None]) & (s <= largest[open_, None])
                   & ((anchors["labels"][a][:, None] == labels[rows]) == same_label)
                   & (anchors["ids"][a][:, None] != ids[rows]))
            i, j = hit.nonzero()
            if not len(i):
                continue
            query = np.concatenate([query, open_[i]])
            found = np.concatenate([found, begin[w] + j])
            scores = np.concatenate([scores, s[i, j].astype(np.int64)])
            best = _best(query, ids[found], scores, n)
            query, found, scores = query[best], found[best], scores[best]
            full = np.flatnonzero(np.bincount(query, minlength=len(chosen)) == n)
            last = np.searchsorted(query, full, side="right") - 1
            worst[full] = np.maximum(worst[full], scores[last])
        out.append((chosen[query], order[found], scores))
    return tuple(np.concatenate([o[k] for o in out] or [np.zeros(0, np.int64)]) for k in range(3))


def _columns(table: pa.Table, width: int) -> dict[str, np.ndarray]:
    codes = _matrix(table["code"].combine_chunks(), width)
    return {"ids": table["id"].to_numpy(), "labels": table["label"].to_numpy(), "codes": codes,
            "norms": _directions(codes)[1],
            "angles": table["angles"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)}


def best_in_ranges(anchors: DataFrame, vectors: DataFrame, n: int, same_label: bool, width: int,
                   blocks: int, shards: int) -> DataFrame:
    """The ``n`` best vectors for each of an anchor's ``ranges`` (structs of a key, the least and the
    largest score): ``anchor_id``, ``key``, ``id``, ``score`` and ``rank``."""
    names = ["anchor_id", "key", "id", "score"]

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in names})
        own, others, wanted = _columns(left, width), _columns(right, width), left["ranges"].combine_chunks()
        ranges = np.column_stack([np.repeat(np.arange(left.num_rows), wanted.value_lengths().to_numpy()),
                                  *(wanted.flatten().field(k).to_numpy() for k in range(3))])
        query, found, scores = search(own, others, ranges, n, same_label)
        return pa.table([own["ids"][ranges[query, 0]], ranges[query, 1], others["ids"][found], scores], names)

    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    place = lambda size: F.pmod(F.xxhash64("id"), F.lit(size)).cast("int")
    left = anchors.toDF(*anchors.columns)  # other columns than those of the vectors it comes from
    left = left.withColumn("block", place(blocks)).withColumn("shard", every(shards))
    right = vectors.withColumn("shard", place(shards)).withColumn("block", every(blocks))
    found = (left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
             .applyInArrow(cell, ", ".join(f"{c} long" for c in names)))
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives`` (other vectors of its label), the best
    ``negatives`` of other labels that score ``least`` to ``most`` percent of the positive.

    ``vectors`` has ``id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``id``. The
    score is the inner product of the components times 256, rounded down; ties go to the smaller id.
    Vectors without id or label, or with a component that is null or not finite, take no part. An id
    that comes several times counts once, with its smallest label and vector; missing components
    count as 0. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    codes = coded(vectors)
    sample = codes.orderBy(F.xxhash64("id"), "id", "code").limit(REFERENCES).toArrow()["code"].combine_chunks()
    width = max([1, *sample.value_lengths().to_pylist()])
    references, norms = _directions(_matrix(sample, width))
    references = references[norms > 0] if (norms > 0).any() else np.eye(1, width)
    vectors = stored(codes.groupBy("id").agg(F.min(F.struct("label", "code")).alias("row")).select("id", "row.*")
                     .withColumn("angles", angles(F.col("code"), references)))
    anchors = vectors.where(is_anchor)
    count, longest = vectors.agg(F.count("*"), F.max(F.size("code"))).first()
    grid = dict(width=max(1, longest or 1), shards=max(LEAST_SHARDS, -(-count // SHARD)),
                blocks=max(1, -(-anchors.count() // BLOCK)))

    anything = F.struct(F.lit(0).cast("long"), F.lit(-NO_LIMIT), F.lit(NO_LIMIT))
    pairs = stored(best_in_ranges(anchors.withColumn("ranges", F.array(anything)), vectors, positives, True, **grid)
                   .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    # least * positive <= 100 * negative <= most * positive, which no positive below 0 allows
    wanted = F.struct("positive_score", F.expr(f"({least} * positive_score + 99) div 100"),
                      F.expr(f"({most} * positive_score) div 100"))
    wanted = (pairs.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_set(wanted).alias("ranges")))
    found = best_in_ranges(anchors.join(wanted, "id"), vectors, negatives, False, **grid)
    return (pairs.join(found.withColumnsRenamed({"key": "positive_score", "id": "negative_id", "score": "negative_score"}),
                       ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector of ``embeddings``. Every seventh vector takes the
    next label (of ten) first, as noise in the labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), label.alias("label"), "embedding")
    return hard_negatives(vectors, F.col("id") % 50 == 0)
