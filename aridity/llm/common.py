"""Reading documents, storing intermediate tables, and hashing words in Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterator
from types import ModuleType
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aridity.session import shared_folder

T = TypeVar("T")
#: The characters that separate words: tab, line feed, vertical tab, form feed, return, space.
SPACES = "\t\n\x0b\x0c\r "
_IS_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACES])
_RNG = np.random.default_rng(2024)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
#: Odd multipliers that tell the places of a word in a shingle apart.
PLACE_CODES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
BLOCK_BYTES = 1 << 21


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: later steps start
    from the files, so a lost executor repeats no earlier work."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """``make()``, called once per Python process: functions are shipped to executors by
    value with every task, so what later tasks should find again is kept here."""
    memory = sys.modules.setdefault("aridity_memory", ModuleType("aridity_memory")).__dict__
    if key not in memory:
        memory[key] = make()
    return memory[key]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string array of about ``size`` bytes (one text at least):
    index of the first text, UTF-8 bytes, and the texts' offsets in them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _power(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base``, modulo 2^64."""
    def powers(n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    usual = BLOCK_BYTES + 2
    return powers(n) if n > usual else kept(("powers", base), lambda: powers(usual))[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def hashed_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts]
    return mixed(found + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each text the index of its first word
    (one more entry at the end). Words do not reach over texts."""
    ink = np.zeros(len(data) + 1, bool)
    ink[:-1] = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = ink[:-1]
    starts = np.flatnonzero(ink & (~before | cut))
    ends = np.flatnonzero(before & (~ink | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, first: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words, and for each text the index of its first one.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    count = np.diff(first)
    made = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], made)
    room = np.repeat(first[1:], made) - at
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    for k in range(n):
        out += np.where(room > k, padded[at + k] * PLACE_CODES[k], np.uint64(0))
    return mixed(out), begin
