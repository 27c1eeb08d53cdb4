"""Text quality as labels mark it: a linear classifier on n-gram indicators.

A text is the set of its byte 3-grams and word pairs. Each n-gram counts by the logarithm of how
much commoner it is in good texts than in bad ones (naive Bayes), and a support vector machine with
hinge loss, fitted by dual coordinate descent, weighs these values. A logistic curve turns its
margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.llm.common import PLACE_CODES, blocks, documents, hashed_spans, mixed, word_spans
from aridity.llm.language import held_out

#: N-grams are hashed to this many places, half for bytes and half for words.
PLACES = 1 << 18
#: Stands for a word that repeats the one before it, whatever the word.
_REPEATED = np.uint64(1)


@dataclass(frozen=True)
class NgramClassifier:
    """Weight of each place, bias, and the logistic curve over margins."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the distinct n-grams of each text, text by text, and where each text begins."""
    texts, half = len(offsets) - 1, np.uint64(PLACES // 2)
    wide = data.astype(np.uint64)
    triples = (wide[:-2] << np.uint64(16)) | (wide[1:-1] << np.uint64(8)) | wide[2:]
    of_triple = np.repeat(np.arange(texts), np.diff(offsets))[:max(0, len(data) - 2)]
    inside = np.arange(len(triples)) + 2 < offsets[of_triple + 1]

    starts, ends, first = word_spans(data, offsets)
    words, of_word = hashed_spans(data, starts, ends), np.repeat(np.arange(texts), np.diff(first))
    same_text = of_word[1:] == of_word[:-1]
    marked = words.copy()
    marked[1:][same_text & (words[1:] == words[:-1])] = _REPEATED
    pairs = (marked[:-1] * PLACE_CODES[0] + marked[1:] * PLACE_CODES[1])[same_text]

    places = np.concatenate([mixed(triples[inside]) % half, half + mixed(pairs) % half])
    owner = np.concatenate([of_triple[inside], of_word[1:][same_text]]).astype(np.uint64)
    keys = np.sort(owner * np.uint64(PLACES) + places)
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    begin = np.searchsorted(keys, np.arange(texts + 1, dtype=np.uint64) * np.uint64(PLACES))
    return (keys % np.uint64(PLACES)).astype(np.int32), begin


def ngram_places(text: Column) -> Column:
    """Sorted distinct n-gram places of each whole text; none for null and empty texts."""
    @F.arrow_udf("array<int>")
    def find(texts: pa.Array) -> pa.Array:
        places, sizes = [np.zeros(0, np.int32)], [[0]]
        for _, data, offsets in blocks(texts):
            found, begin = ngrams(data, offsets)
            places.append(found)
            sizes.append(np.diff(begin))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                        pa.array(np.concatenate(places)))

    return find(text)


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each place the log of its share among good texts over that among bad ones."""
    def share(chosen: np.ndarray) -> np.ndarray:
        held = np.concatenate([texts[i] for i in np.flatnonzero(chosen)] or [np.zeros(0, np.int32)])
        counts = 1.0 + np.bincount(held, minlength=PLACES)
        return counts / counts.sum()

    return np.log(share(good) / share(~good))


def support_vectors(texts: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 12,
                    seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights over places and bias that minimise hinge loss plus half their squared length.

    Each step solves the dual problem for one text exactly. Both classes have the same total cost,
    and a text's values are divided by the root of their number, so that length does not count.
    """
    ratios, sign = log_count_ratios(texts, good), np.where(good, 1.0, -1.0)
    most = cost * len(texts) / 2 / np.where(good, max(1, good.sum()), max(1, (~good).sum()))
    values = [ratios[t] / np.sqrt(max(1, len(t))) for t in texts]
    square = np.array([v @ v + 1 for v in values])
    weights, bias, alpha = np.zeros(PLACES), 0.0, np.zeros(len(texts))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(texts)):
            slope = sign[i] * (weights[texts[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - slope / square[i], 0.0), most[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[texts[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return weights * ratios, bias


def margins(texts: list[np.ndarray], weights: np.ndarray, bias: float) -> np.ndarray:
    return np.array([weights[t].sum() / np.sqrt(max(1, len(t))) + bias for t in texts])


def logistic_curve(x: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the likeliest curve, by Newton steps; targets are drawn in a little from
    0 and 1 so that the curve stays finite where a margin separates the classes."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    design, beta = np.column_stack([x, np.ones(len(x))]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design.T * (p * (1 - p) + 1e-9)) @ design + 1e-6 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(hessian, design.T @ (p - target) + 1e-6 * beta), -2, 2)
    return float(max(beta[0], 0.0)), float(beta[1])


def train(texts: list[np.ndarray], good: np.ndarray, folds: int = 4) -> NgramClassifier:
    """Fit on the n-gram places of labelled texts. Each text's margin for the logistic curve comes
    from a machine fitted without its fold."""
    fold, unseen = np.arange(len(texts)) % folds, np.zeros(len(texts))
    for k in range(folds):
        rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        fitted = support_vectors([texts[i] for i in rest], good[rest])
        unseen[own] = margins([texts[i] for i in own], *fitted)
    return NgramClassifier(*support_vectors(texts, good), *logistic_curve(unseen, good))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> NgramClassifier | float:
    """The classifier fitted on about ``rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 do not count; an id with several labels takes the smallest. Where all
    labels agree, the result is that label as a constant score; without any, it is 0.5.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    found = (docs.select("doc_id", "text").join(known, "doc_id")
             .select("doc_id", "quality", ngram_places(F.col("text")).alias("places"))
             .toArrow().sort_by([("doc_id", "ascending")]))
    good = found["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return float(good[0]) if len(good) else 0.5
    return train([p.values.to_numpy() for p in found["places"]], good)


def quality_score(text: Column, model: NgramClassifier | float) -> Column:
    """Probability (0 to 1) that each whole text is good; null counts as empty."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, data, offsets in blocks(texts):
            places, begin = ngrams(data, offsets)
            sums = np.concatenate([[0.0], np.cumsum(model.weights[places])])
            found = np.diff(sums[begin]) / np.sqrt(np.maximum(1, np.diff(begin)))
            out.append(model.probability(found + model.bias))
        return pa.array(np.concatenate(out))

    return score(text)


def scored_documents(spark: SparkSession, root: str, least: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from labels of those that are not held out."""
    docs, out = documents(spark, root), held_out(F.col("doc_id"))
    model = fit_quality(docs.where(~out), spark.read.parquet(f"{root}/labels.parquet"))
    return (docs.select("doc_id", out.alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= least).cast("int")))
