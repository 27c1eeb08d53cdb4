"""Byte-level BPE: texts to token ids and back, from a public tokenizer's JSON file.

A piece of text (a word with its leading space, a number, a run of signs) is encoded by a
priority queue of merge ranks over a doubly linked list of symbols. Merges take out
neighbours, so queued pairs may be stale when their turn comes; those are skipped. Decoding
joins the vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.llm.common import documents, kept

#: How byte-level tokenizers split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.json"
#: Encoded pieces that a Python worker keeps at most; the memory is emptied when full.
KEPT_PIECES = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1 characters
    stand for themselves, the others for the characters from U+0100 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePairs(dict):
    """Encoder and decoder of one vocabulary. As a dict it holds the ids of pieces seen, as
    little-endian 32-bit integers."""

    def __init__(self, source: str) -> None:
        super().__init__()
        file = json.loads(source)
        if file["model"]["type"] != "BPE" or (file["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("the tokenizer file is not a byte-level BPE")
        letters, vocabulary = byte_letters(), file["model"]["vocab"]
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.strings = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if t not in special}
        self.strings |= {i: t.encode() for t, i in special.items()}
        self.symbols = {b: vocabulary[c] for c, b in letters.items()}
        self.merges = {}
        for rank, merge in enumerate(file["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self.split = regex.compile(PIECES).findall
        self.special = special
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def merged(self, symbols: list[int]) -> list[int]:
        """Apply merges by rank, leftmost first, until none fits."""
        n, merges = len(symbols), self.merges
        queue = [(merges[pair][0], i, merges[pair][1], pair)
                 for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapq.heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            _, i, new, (left, right) = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = new, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((new, symbols[k])):
                    heapq.heappush(queue, (found[0], i, found[1], (new, symbols[k])))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], new))):
                heapq.heappush(queue, (found[0], h, found[1], (symbols[h], new)))
        return [s for s in symbols if s >= 0]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.clear()
        ids = self.merged([self.symbols[b] for b in piece.encode()])
        packed = self[piece] = np.array(ids, "<i4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed. Special tokens written out in the text become their ids."""
        if not self.at_special or not any(t in text for t in self.special):
            return b"".join(map(self.__getitem__, self.split(text)))
        return b"".join(np.array([self.special[part]], "<i4").tobytes() if part in self.special
                        else b"".join(map(self.__getitem__, self.split(part)))
                        for part in self.at_special.split(text))

    def decode(self, ids: list[int]) -> str:
        """Text of ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def vocabulary(source: str) -> BytePairs:
    return kept(("pairs", source), lambda: BytePairs(source))


def vocabulary_source(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a tokenizer file in ``folder`` (default: the one TOKENIZER_DIR names).

    It is read where the job starts and travels with it, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_ids(text: Column, source: str) -> Column:
    """Token ids of each whole text; none for null and empty texts."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pairs = vocabulary(source)
        packed = [pairs.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    # Spark repeats a deterministic function wherever its result is used.
    return encode.asNondeterministic()(text)


def token_text(ids: Column, source: str) -> Column:
    """Text that token ids stand for; empty for null or no ids."""
    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        pairs, flat = vocabulary(source), arrays.flatten().to_numpy()
        ends = np.cumsum(pc.list_value_length(arrays).fill_null(0).to_numpy())
        return pa.array([pairs.decode(flat[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())

    return decode(ids)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    source = vocabulary_source()
    coded = documents(spark, root).select("doc_id", token_ids(F.col("text"), source).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(token_text(F.col("ids"), source), 256).alias("decoded_sha256"))
