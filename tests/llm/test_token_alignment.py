"""Token alignment against a plain loop over the tokenizers' own output. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from aridity.llm import token_alignment as alignment
from aridity.llm.bpe import byte_letters, vocabulary_source

ODD = [None, "", " ", "\n", "  two  spaces \n\n end \n", "a▁b", "<s> x </s><|endoftext|>", "<0x0A>", "a\r\n b\r", "é日本語 ﬁ\x00",
       "//\r\n);\r x", "x" * 900, "rain " * 700, "rain " * 700, "　wide\tspace"]


def encoders() -> tuple[Tokenizer, sentencepiece.SentencePieceProcessor]:
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/{alignment.BYTE_TOKENIZER}")
    whole.encode_special_tokens = True
    return whole, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_TOKENIZER}")


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def expected(texts: list[str | None]) -> list[tuple]:
    """Counts, groups, best links and summed document counts of each text."""
    whole, pieces = encoders()
    letters, found, held = byte_letters(), [], Counter()
    for text in texts:
        a, b = whole.encode(f" {text or ''}", add_special_tokens=False).ids, pieces.encode(text or "")
        bytes_a = [bytes(letters[c] for c in whole.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                   else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found.append(([], [], [], []))
            continue
        at_a, at_b = spans(bytes_a), spans(bytes_b)
        links = [(i, j) for i, (s, e) in zip(a, at_a) for j, (t, f) in zip(b, at_b) if s < f and t < e]
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = ["|".join(",".join(str(i) for i, (_, e) in zip(ids, at) if low < e <= high) for ids, at in ((a, at_a), (b, at_b)))
                  for low, high in zip([0, *cuts], cuts)]
        held.update(set(links))
        found.append((a, b, groups, links))
    best = {a: max(n for (x, _), n in held.items() if x == a) for a in {a for a, _ in held}}
    return [(len(a), len(b), len(groups), len(links), ";".join(groups),
             sum(held[link] == best[link[0]] for link in links), sum(held[link] for link in links))
            for a, b, groups, links in found]


def test_alignment_equals_a_plain_loop(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choice(["rain", "Dürre", "x1,", "river-bed", "1234"]) for _ in range(rng.randrange(60)))
                   for _ in range(80)]
    rows = [(i if i % 9 else None, t, 1) for i, t in enumerate(texts)]  # some ids are null and repeat
    docs = spark.createDataFrame(rows, "id int, text string, n_a int").repartition(3)
    found = alignment.aligned_tokens(docs, vocabulary_source(), alignment.piece_model()).collect()
    want = Counter((rows[i][0], *row) for i, row in enumerate(expected(texts)))
    assert Counter(tuple(r) for r in found) == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "id long, text string")
    assert alignment.aligned_tokens(docs, vocabulary_source(), alignment.piece_model()).count() == 0


@pytest.mark.parametrize("share", [0.01, 0.5, 1.0])
def test_bitmaps_give_back_their_documents(share):
    """Both the list and the bit form, over several ranges, with repeated links."""
    rng = np.random.default_rng(1)
    numbers = np.flatnonzero(rng.random(3 * alignment.RANGE) < share) + 5 * alignment.RANGE
    times = rng.integers(1, 9, len(numbers))
    links = Counter()
    for pair, span, plane, held, bits in alignment.bitmaps(numbers, np.full(len(numbers), 7), times):
        assert (pair == 7).all() and held.sum() == (len(numbers) if plane[0] == 0 else 0)
        row, place = alignment.places(list(bits))
        for r, p in zip(row, place):
            links[span[r] * alignment.RANGE + p] += 1 << plane[r]
    assert links == dict(zip(numbers.tolist(), times.tolist()))
