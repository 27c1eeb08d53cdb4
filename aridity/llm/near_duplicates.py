"""Near duplicates: all pairs of texts whose sets of five-word shingles are alike.

MinHash bands find candidates. Each band, here called a tree, has a hash of a few MinHash values,
the prefix. All prefixes have one length: the longest at which two texts at the threshold
share one in some tree with the target probability. The texts of each prefix are then
compared exactly, in blocks of bounded size, by their whole shingle sets.

Texts with equal shingle sets count as one text throughout, and links are counted where they
are found instead of being written out, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.llm.common import (PLACE_CODES, blocks, documents, hashed_spans, mixed, shingles, stored,
                                word_spans)

WORDS = 5
#: MinHash values per tree.
FULL_PREFIX = 8
#: Texts of one prefix that are compared with each other at once.
BLOCK = 512


def prefix_length(threshold: float, trees: int, recall: float) -> int:
    """The longest prefix at which two texts as similar as ``threshold`` meet in at least one
    tree with probability ``recall``."""
    length = FULL_PREFIX
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes of a block of texts and the index of each text's first one."""
    for _, data, offsets in blocks(texts):
        starts, ends, first = word_spans(data, offsets)
        yield shingles(hashed_spans(data, starts, ends), first, WORDS)


def _per_text(reduce: np.ufunc, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``reduce`` over each text's values; 0 for texts without any."""
    out, filled = np.zeros(len(first) - 1, np.uint64), first[1:] > first[:-1]
    if filled.any():
        out[filled] = reduce.reduceat(values, first[:-1][filled])
    return out


def sketches(docs: DataFrame, key: str, text: str, trees: int, length: int) -> DataFrame:
    """``doc``, two hashes of the text's whole shingle set (null without words), and the hash
    of its prefix in each tree."""
    @F.arrow_udf("set1 long, set2 long, prefixes array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sets, prefixes = [np.zeros((0, 3), np.uint64)], [np.zeros((0, trees), np.uint64)]
        for codes, first in _shingle_sets(texts):
            text_of = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
            order = np.lexsort((codes, text_of))
            new = np.ones(len(codes), bool)
            new[1:] = (codes[order][1:] != codes[order][:-1]) | (text_of[order][1:] != text_of[order][:-1])
            once = np.where(new, codes[order], 0)
            sets.append(np.column_stack([
                _per_text(np.add, once, first),
                _per_text(np.add, np.where(new, mixed(once + np.uint64(1)), 0), first), np.diff(first)]))
            found = np.zeros((len(first) - 1, trees), np.uint64)
            for tree in range(trees):
                for k in range(length):
                    multiplier = mixed(np.array([1 + tree * FULL_PREFIX + k], np.uint64)) | np.uint64(1)
                    found[:, tree] += _per_text(np.minimum, codes * multiplier, first) * PLACE_CODES[k]
            prefixes.append(mixed(found + np.arange(trees, dtype=np.uint64)))
        sets, prefixes = np.vstack(sets), np.vstack(prefixes).view(np.int64)
        empty = sets[:, 2] == 0
        lists = pa.FixedSizeListArray.from_arrays(pa.array(prefixes.ravel()), trees).cast(pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array(sets[:, 0].view(np.int64), mask=empty),
                                           pa.array(sets[:, 1].view(np.int64), mask=empty), lists],
                                          ["set1", "set2", "prefixes"])

    return docs.select(F.col(key).alias("doc"), sketch(F.col(text)).alias("s")).select("doc", "s.*")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of sets (row: element and set number) of two sides."""
    codes, place = np.unique(np.concatenate([a["code"], b["code"]]), return_inverse=True)
    in_both = np.isin(np.arange(len(codes)), place[:len(a)]) & np.isin(np.arange(len(codes)), place[len(a):])
    rank = np.cumsum(in_both) - 1
    out = np.zeros((a["set"].max() + 1, b["set"].max() + 1), np.float32)
    sides = [(rank[p], s["set"], in_both[p]) for p, s in ((place[:len(a)], a), (place[len(a):], b))]
    step = 4096
    for low in range(0, int(in_both.sum()), step):
        parts = []
        for (at, number, keep), n in zip(sides, out.shape, strict=True):
            here = keep & (at >= low) & (at < low + step)
            part = np.zeros((n, step), np.float32)
            part[number[here], at[here] - low] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T
    return out


def _flat(members: list[tuple]) -> np.ndarray:
    flat = np.zeros(sum(len(m[2]) for m in members), [("code", np.uint64), ("set", np.int64)])
    if members:
        flat["code"] = np.concatenate([m[2] for m in members])
        flat["set"] = np.repeat(np.arange(len(members)), [len(m[2]) for m in members])
    return flat


def compared(prefix: int, left: list[tuple], right: list[tuple], threshold: float) -> Iterator[tuple]:
    """Links among ``left``, or between it and ``right`` where that is given.

    Members are (id, all their prefixes, shingle set). Gives (id, smallest linked id here or
    own, links that no smaller common prefix also finds) for each member with a link.
    """
    alone, right = not right, right or left
    sizes = [np.array([len(m[2]) for m in side], np.float32) for side in (left, right)]
    if len(left) == len(right) == 1:
        shared = np.array([[len(np.intersect1d(left[0][2], right[0][2], True))]], np.float32)
    else:
        shared = _common(_flat(left), _flat(right))
    # In whole numbers, so that a pair exactly at the threshold is a link.
    union = sizes[0][:, None] + sizes[1][None] - shared
    linked = shared.astype(np.float64) >= threshold * union - 1e-9 * union
    if alone:
        linked = np.triu(linked, 1)
    a, b = linked.nonzero()
    if not len(a):
        return
    counts = np.ones(len(a), np.int64)
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        if len(left[x][1]) > 1 and len(right[y][1]) > 1:
            counts[i] = min(left[x][1] & right[y][1]) == prefix
    ids = [np.array([m[0] for m in side]) for side in (left, right)]
    ends, numbers = np.unique(np.concatenate([ids[0][a], ids[1][b]]), return_inverse=True)
    x, y = numbers[:len(a)], numbers[len(a):]
    root = np.arange(len(ends))
    while True:
        lower = root.copy()
        np.minimum.at(lower, x, root[y])
        np.minimum.at(lower, y, root[x])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    n = np.bincount(x, counts, len(ends)) + np.bincount(y, counts, len(ends))
    yield from zip(ends.tolist(), ends[root].tolist(), n.astype(int).tolist(), strict=True)


def links(docs: DataFrame, key: str, text: str, texts: DataFrame, threshold: float) -> DataFrame:
    """``doc``, ``root`` and ``n_links`` as ``compared`` gives them, for all prefixes that at
    least two of ``texts`` (``doc`` and ``prefixes``) share."""
    found = texts.select("doc", F.explode("prefixes").alias("prefix"))
    member = F.xxhash64("doc")
    # Trees that bring the same texts together need only one comparison.
    shared = (found.groupBy("prefix")
              .agg(F.count("*").alias("n"), F.bit_xor(member).alias("x"), F.sum(F.shiftright(member, 40)).alias("s"))
              .where("n > 1").groupBy("n", "x", "s").agg(F.min("prefix").alias("prefix")).select("prefix", "n"))
    members = stored(found.join(shared, "prefix"))
    candidates = members.groupBy("doc").agg(F.collect_set("prefix").alias("prefixes"))

    @F.arrow_udf("binary")
    def shingle_set(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(codes[a:b]).tobytes() for codes, first in _shingle_sets(texts)
                         for a, b in zip(first, first[1:])], pa.binary())

    # The candidates grow with the corpus, so they are not broadcast.
    sets = (docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
            .join(candidates.hint("merge"), "doc")
            .select("doc", "prefixes", shingle_set("text").alias("shingles")))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("doc", F.lit(7)), parts).cast("int")
    placed = (members.select("doc", "prefix", part.alias("part"),
                             F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
              .select("doc", "prefix", "part", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high")))
    place = ["prefix", "low", "high"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(at: tuple, rows: list[tuple]) -> list[tuple]:
            left = [r[1:] for r in rows if r[0] == at[1]]
            right = [r[1:] for r in rows if r[0] != at[1]]
            return list(compared(at[0], left, right, threshold)) if at[1] == at[2] or left and right else []

        at, rows, out = None, [], []
        for batch in batches:
            places = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            for i, now in enumerate(places):
                if now != at:
                    out += block(at, rows) if rows else []
                    at, rows = now, []
                rows.append((batch.column(3)[i].as_py(), batch.column(4)[i].as_py(),
                             set(batch.column(5)[i].as_py()), np.frombuffer(batch.column(6)[i].as_py(), np.uint64)))
            if out:
                yield batch_of(out)
                out = []
        if rows and (out := block(at, rows)):
            yield batch_of(out)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                          ["doc", "root", "n_links"])

    return (placed.join(sets, "doc").select(*place, "part", "doc", "prefixes", "shingles")
            .repartition(*place).sortWithinPartitions(*place)
            .mapInArrow(compare, "doc long, root long, n_links long"))


def components(edges: DataFrame) -> DataFrame:
    """``doc`` and the smallest id connected to it, from edges ``a``, ``b``.

    Each round hangs the larger neighbours of every node under its smallest one, then the
    smaller neighbours likewise, until nothing moves.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.join(least, "a")
        hung = moved.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.where("a <> least").select("a", F.col("least").alias("b"))
        return (hung if larger else hung.union(own)).distinct()

    edges, before = edges.where("a <> b").distinct(), None
    while True:
        edges = stored(star(star(edges, True), False))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8,
                    trees: int = 16, recall: float = 0.9995) -> DataFrame:
    """For every row ``class_id``, the smallest id among all texts linked to it directly or over
    others, and ``n_links``, the number of other texts with a Jaccard similarity of at least
    ``threshold``.

    Texts with fewer than five words have one shingle; null texts and texts without words
    link to nothing. Rows with equal texts share a class. Keys are whole numbers.
    """
    seen = stored(sketches(docs, key, text, trees, prefix_length(threshold, trees, recall)))
    texts = stored(seen.where("set1 is not null and doc is not null").groupBy("set1", "set2")
                   .agg(F.min("doc").alias("doc"), F.first("prefixes").alias("prefixes")))
    found = stored(links(docs, key, text, texts.select("doc", "prefixes"), threshold))
    roots = components(found.select(F.col("doc").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("doc").agg(F.sum("n_links").alias("n_links"))
    classes = (texts.select("set1", "set2", F.col("doc").alias("first")).join(
        counts.join(roots, "doc", "left").withColumnRenamed("doc", "first"), "first", "left"))
    return (seen.select("doc", "set1", "set2").join(classes, ["set1", "set2"], "left")
            .select(F.col("doc").alias(key), F.coalesce("root", "first", "doc").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates(documents(spark, root))
