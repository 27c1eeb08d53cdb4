"""Token counts of long made-up texts with few or no places to cut."""

from __future__ import annotations

import os
import random
import time

import pytest
from tokenizers import Tokenizer

from aridity.llm import token_counts
from aridity.llm.bpe import VOCABULARY, vocabulary_source

RNG = random.Random(6)
LETTERS = "".join(RNG.choice("abcdefgh") for _ in range(60_000))
TEXTS = {
    "letters": LETTERS, "one letter": "a" * 50_000, "signs": "=-" * 20_000, "spaces": "x" + " " * 40_000 + "y",
    "letters and digits": "".join(RNG.choice("abcXYZ0189") for _ in range(60_000)),
    "contractions": "it's'll've!'s''t'" * 3000, "special tokens": "<|endoftext|>" * 4000,
    "words after a run": "z" * 30_000 + " some words, it's 12 " * 900, "chinese": "雨水河田" * 9000,
    "lines": "".join(f"{RNG.random()}\n\n\t{RNG.choice(['é', 'ß', 'x'])}\r\n" for _ in range(3000)),
}


@pytest.fixture(scope="module")
def coder():
    return token_counts.encoding(vocabulary_source())


@pytest.mark.parametrize("name", TEXTS)
@pytest.mark.parametrize("chunk", [700, 16384])
def test_counts_equal_the_library(coder, name, chunk):
    whole = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")
    want = len(whole.encode(TEXTS[name], add_special_tokens=False).ids)
    assert token_counts.count_tokens(TEXTS[name], coder, chunk) == want


@pytest.mark.parametrize("text", [(LETTERS * 14)[:800_000], (TEXTS["letters and digits"] * 14)[:800_000],
                                  "<|endoftext|>" * 60_000])
def test_time_grows_with_the_text(coder, text):
    """At most about three times what one piece takes."""
    def seconds(work) -> float:
        began = time.perf_counter()
        work()
        return time.perf_counter() - began

    once = min(seconds(lambda: coder.encode(text, allowed_special="all")) for _ in range(2))
    assert min(seconds(lambda: token_counts.count_tokens(text, coder)) for _ in range(2)) < 3 * once + 0.3
