"""Token counts of texts of any length, by overlapping chunks.

A huge text is encoded in chunks that overlap. Two neighbours are spliced at a place in the overlap
where both have a token boundary and the text goes over from one kind of character to another: the
split pattern never reaches over such a place, so both sides are encoded alike whatever surrounds
them. Where an overlap has none, the first chunk grows until it holds one, to twice its length at
least, so that the work stays in proportion to the text.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.llm.bpe import PIECES, byte_letters, vocabulary_source
from aridity.llm.common import documents, kept

#: Between a word, number or run of signs and another kind of character. An apostrophe may belong to
#: the letters after it.
STABLE = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])")


def encoding(source: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE file whose ids follow the order of its merges."""
    return kept(("encoding", source), lambda: _encoding(source))


def _encoding(source: str) -> tiktoken.Encoding:
    file, letters = json.loads(source), byte_letters()
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    vocabulary = {t: i for t, i in file["model"]["vocab"].items() if t not in special}
    joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in file["model"]["merges"]]
    if [vocabulary[t] for t in joined] != sorted(vocabulary[t] for t in joined):
        raise ValueError("the ids of the tokenizer file do not follow its merges")
    ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items()}
    return tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def _ends(coder: tiktoken.Encoding, tokens: list[int], start: int) -> np.ndarray:
    """The byte at which each token ends, counted from the start of the text."""
    return start + np.cumsum([len(b) for b in coder.decode_tokens_bytes(tokens)], dtype=np.int64)


def count_tokens(text: str, coder: tiktoken.Encoding, chunk: int = 16384, overlap: int = 128) -> int:
    """Tokens of a whole text, encoded ``chunk`` characters at a time."""
    encode = lambda part: coder.encode(part, allowed_special="all", disallowed_special=())
    total, start, end = 0, 0, chunk  # text[start:] is still to be counted, from a splice on
    tokens = encode(text[:end])
    while end < len(text):
        begin = max(start, end - overlap)
        following = encode(text[begin:end + chunk])
        if place := _splice(text, coder, tokens, following, start, begin, end):
            start, left, right = place
            total, tokens, end = total + left, following[right:], end + chunk
        else:
            ahead = STABLE.search(text, end)
            end = max(2 * end - start, ahead.end() + overlap // 2 if ahead else len(text))
            tokens = encode(text[start:end])
    return total + len(tokens)


def _splice(text: str, coder: tiktoken.Encoding, tokens: list[int], following: list[int],
            start: int, begin: int, end: int) -> tuple[int, int, int] | None:
    """The last stable boundary that both chunks have: its character, the tokens of the first
    chunk before it, and those of the second."""
    places = [m.start() for m in STABLE.finditer(text, begin, end) if m.start() > begin]
    origin = len(text[start:begin].encode())
    # Only the tail of the first chunk can reach into the overlap: a token has a byte at least.
    tail = max(0, len(tokens) - len(text[begin:end].encode()))
    rest = len(text[start:end].encode()) - sum(map(len, coder.decode_tokens_bytes(tokens[tail:])))
    left, right = _ends(coder, tokens[tail:], rest), _ends(coder, following, origin)
    for i in reversed(places):
        byte = origin + len(text[begin:i].encode())
        a, b = np.searchsorted(left, byte), np.searchsorted(right, byte)
        if a < len(left) and b < len(right) and left[a] == byte == right[b]:
            return i, tail + int(a) + 1, int(b) + 1
    return None


def n_tokens(text: Column, source: str, chunk: int = 16384) -> Column:
    """Number of tokens of each whole text; 0 for null and empty texts."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        coder = encoding(source)
        return pa.array([count_tokens(t.as_py() or "", coder, chunk) for t in texts], pa.int64())

    return count(text)


def document_tokens(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    text = F.coalesce("text", F.lit(""))
    return (documents(spark, root)
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    n_tokens(text, vocabulary_source()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
