"""Language identification with a byte convolutional network trained in NumPy.

Filters two, three and four bytes wide slide over fixed windows of the lower-cased UTF-8
text; the largest response of each filter in a window feeds a softmax over the languages.
A text's language is the one with the largest mean probability over all its windows,
weighted by their length, so whole texts count and not their beginnings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.llm.common import blocks, documents

WIDTHS = (2, 3, 4)
UNDETERMINED = "und"


@dataclass(frozen=True)
class ByteConvNet:
    """``filters``: response of each filter to each byte at each place, by width;
    ``head`` and ``bias``: from pooled responses to languages."""

    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    head: np.ndarray
    bias: np.ndarray
    window: int

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of all filters to each pair of bytes at places 0-1 and at places 2-3."""
        none = np.zeros((256, self.filters[0].shape[2]), np.float32)
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1)
        return (np.hstack([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])]),
                np.hstack([pair(none, none), pair(three[2], none), pair(four[2], four[3])]))

    def probabilities(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray],
                      step: int = 64) -> np.ndarray:
        pooled = np.empty((len(windows), self.head.shape[0]), np.float32)
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        for i in range(0, len(windows), step):
            part = pairs[i:i + step]
            found = np.take(tables[0], part[:, :-2], axis=0)
            found += np.take(tables[1], part[:, 2:], axis=0)
            found.max(axis=1, out=pooled[i:i + step])
        return _softmax(np.maximum(pooled, 0) @ self.head + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Consecutive windows of each text, the last padded with zero bytes (one at least),
    and for each text the index of its first window."""
    length = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-length // window)))])
    out = np.zeros(first[-1] * window, np.uint8)
    out[np.arange(len(data)) + np.repeat(first[:-1] * window - offsets[:-1], length)] = data
    return out.reshape(-1, window), first


def train(texts: list[str], labels: list[str], window: int = 256, filters: int = 8,
          passes: int = 4, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Fit the network on the windows of labelled texts by stochastic gradient steps (Adam).

    Each language has the same weight, however many texts it has. Runs repeat exactly.
    """
    rng = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    known = pc.utf8_lower(pa.array(texts, pa.large_string()))
    x, y = [], []
    for first, data, offsets in blocks(known):
        cut, begin = cut_windows(data, offsets, window)
        x.append(cut)
        y.append(np.repeat([languages.index(v) for v in labels[first:first + len(offsets) - 1]],
                           np.diff(begin)))
    x, y = np.vstack(x), np.concatenate(y)
    weight = (len(y) / len(languages) / np.maximum(1, np.bincount(y, minlength=len(languages))))[y]
    values = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
    values += [rng.normal(0, 0.3, (len(WIDTHS) * filters, len(languages))).astype(np.float32),
               np.zeros(len(languages), np.float32)]
    means = [np.zeros_like(v) for v in values]
    squares = [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(x))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            grads = _gradients(values, x[rows], y[rows], weight[rows])
            step += 1
            for v, g, m, s in zip(values, grads, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return ByteConvNet(languages, tuple(values[:3]), values[3], values[4], window)


def _gradients(values: list[np.ndarray], x: np.ndarray, y: np.ndarray,
               weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy; through a maximum, only its place counts."""
    *kernels, head, bias = values
    pooled, places = [], []
    for kernel in kernels:
        width = len(kernel)
        found = sum(kernel[k][x[:, k:x.shape[1] - width + 1 + k]] for k in range(width))
        places.append(found.argmax(axis=1))
        pooled.append(np.take_along_axis(found, places[-1][:, None], axis=1)[:, 0])
    pooled = np.hstack(pooled)
    active = np.maximum(pooled, 0)
    error = _softmax(active @ head + bias)
    error[np.arange(len(y)), y] -= 1
    error *= (weight / len(y))[:, None].astype(np.float32)
    back = (error @ head.T) * (pooled > 0)
    grads = []
    for j, kernel in enumerate(kernels):
        n = kernel.shape[2]
        part, grad = back[:, j * n:(j + 1) * n], np.zeros_like(kernel)
        for k in range(len(kernel)):
            byte = np.take_along_axis(x, places[j] + k, axis=1)
            np.add.at(grad[k], (byte, np.arange(n)[None]), part)
        grads.append(grad)
    return [*grads, active.T @ error, error.sum(axis=0)]


def language_of(text: Column, model: ByteConvNet | None) -> Column:
    """Struct of ``lang`` and ``score`` (mean probability, 0 to 1) for each text.

    Null texts and texts without a letter get ``und`` with score 0; so do all texts
    without a model.
    """
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        tables = model.tables()
        best, score = [], []
        for _, data, offsets in blocks(pc.utf8_lower(texts)):
            windows, first = cut_windows(data, offsets, model.window)
            length = np.maximum(1, (windows != 0).sum(axis=1))[:, None]
            total = np.add.reduceat(model.probabilities(windows, tables) * length, first[:-1])
            total /= total.sum(axis=1, keepdims=True)
            best.append(total.argmax(axis=1))
            score.append(total.max(axis=1))
        names = pa.array(model.languages).take(pa.array(np.concatenate(best or [np.zeros(0, int)])))
        scores = pa.array(np.concatenate(score or [np.zeros(0)]).astype(float).clip(0, 1))
        return pa.StructArray.from_arrays([names, scores], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)


def certainty_of(text: Column, model: ByteConvNet | None) -> Column:
    """Mean probability (0 to 1) of each window's own best language, high also for texts in
    several languages. 0 for texts without a letter; without a model 1 for all others."""
    @F.arrow_udf("double")
    def certainty(texts: pa.Array) -> pa.Array:
        tables, out = model.tables(), [np.zeros(0)]
        for _, data, offsets in blocks(pc.utf8_lower(texts)):
            windows, first = cut_windows(data, offsets, model.window)
            length = np.maximum(1, (windows != 0).sum(axis=1))
            best = model.probabilities(windows, tables).max(axis=1) * length
            out.append(np.add.reduceat(best, first[:-1]) / np.add.reduceat(length, first[:-1]))
        return pa.array(np.concatenate(out).astype(float).clip(0, 1))

    return F.when(text.rlike(r"\p{L}"), certainty(text) if model else F.lit(1.0)).otherwise(0.0)


def labelled_sample(docs: DataFrame, per_language: int = 600, pieces: int = 16, length: int = 256) -> list:
    """About ``per_language`` labelled texts of each language, chosen by a hash of the id. Longer ones
    are represented by ``pieces`` pieces of ``length`` characters from all over the text."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return []
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    share = F.create_map(*[F.lit(v) for row in counts for v in
                           (row["lang"], min(1.0, per_language / row["count"]) * 1_000_003)])
    room = F.length("text") - length
    spread = F.concat(*[F.substr("text", F.floor(room * (k / (pieces - 1))).cast("int") + 1, F.lit(length))
                        for k in range(pieces)])
    return (known.where(draw < share[F.col("lang")])
            .select("doc_id", F.when(room > (pieces - 1) * length, spread).otherwise(F.col("text")).alias("text"), "lang")
            .collect())


def fit_languages(docs: DataFrame, per_language: int = 600) -> ByteConvNet | None:
    """The network fitted on a sample of the documents that have a language; None if no
    document has one."""
    rows = sorted(labelled_sample(docs, per_language))
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = documents(spark, root)
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language_of(F.col("text"), model)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
