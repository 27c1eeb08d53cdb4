"""The results of whole jobs, digests included, against plain Python on the small dirty tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aridity.llm import bpe, exact_dedup, line_dedup, mixing, quality, token_counts, warc
from tests.conftest import table_dir

ROOT = table_dir("odd")
SPACE = " \t\n\r\x0b\x0c"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{ROOT}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def tokens(texts) -> dict[int, tuple[list[int], str]]:
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{bpe.VOCABULARY}")
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    return {i: (v, library.decode(v, skip_special_tokens=False)) for i, v in ids.items()}


def test_token_round_trip(spark, tokens):
    want = {(i, len(v), sha(",".join(map(str, v))), sha(text)) for i, (v, text) in tokens.items()}
    assert {tuple(r) for r in bpe.token_round_trip(spark, ROOT).collect()} == want


def test_document_tokens(spark, texts, tokens):
    want = {(i, len(texts[i].encode()), len(v), len(v) > 512) for i, (v, _) in tokens.items()}
    assert {tuple(r) for r in token_counts.document_tokens(spark, ROOT).collect()} == want


def test_without_shared_lines(spark, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key, holders = lambda line: line.strip(SPACE).translate(lower), defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    want = set()
    for i, text in texts.items():
        lines = text.split("\n")
        stay = [line for line in lines if gone.get(key(line), i) == i]
        want.add((i, len(lines), len(lines) - len(stay), sha("\n".join(stay))))
    found = line_dedup.without_shared_lines(spark, ROOT)
    assert {tuple(r) for r in found.collect()} == want and sum(w[2] for w in want) > 0


def test_document_copies(spark, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    want = {(i, max(groups[t]), len(groups[t]), i == max(groups[t]), sha(t)) for i, t in texts.items()}
    assert {tuple(r) for r in exact_dedup.document_copies(spark, ROOT).collect()} == want


def test_copies_without_an_id(spark):
    """Made-up rows: a row without an id stays only where no row of its group has one."""
    rows = [(None, "a"), (None, "a"), (3, "a"), (None, "b"), (None, "b"), (None, "c"), (-5, None), (None, "")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text_sha256, r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == sorted([
        (sha("a"), 0, 3, 3, False), (sha("a"), 0, 3, 3, False), (sha("a"), 3, 3, 3, True), (sha("b"), 0, 0, 2, True),
        (sha("b"), 0, 0, 2, True), (sha("c"), 0, 0, 1, True), (sha(""), -5, -5, 2, True), (sha(""), 0, -5, 2, False)])


def test_archived_pages(spark):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{ROOT}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = set()
    for i, payload in pages.items():
        again = len(payload) >= 100 and first[payload] != i
        want.add((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response",
                  first[payload] if again else None))
    assert {tuple(r) for r in warc.archived_pages(spark, ROOT).collect()} == want


def test_mixed_documents(spark, texts):
    """Sizes and targets as stated; what is taken stays near the target and under three copies."""
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{ROOT}/documents.parquet").collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    names = sorted(set(source.values()) - {None}) + [None] * (None in source.values())
    total = {s: sum(size[i] for i in texts if source[i] == s) for s in names}
    weight = {s: 1 + k % 3 for k, s in enumerate(names)}
    target, free, rest = {}, set(names), float(sum(total.values()))
    while free:
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * total[s]}
        target |= {s: 3.0 * total[s] for s in full} or share
        rest, free = rest - sum(3.0 * total[s] for s in full), free - full if full else set()
    taken = defaultdict(int)
    rows = mixing.mixed_documents(spark, ROOT).collect()
    assert len(rows) == len(texts)
    for r in rows:
        s = source[r.doc_id]
        assert (r["size"], r.source_size) == (size[r.doc_id], total[s]) and r.target == pytest.approx(target[s])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + max(size.values()) for s in names)


def test_statistics_of_document_quality(spark, texts):
    for r in quality.document_quality(spark, ROOT).collect():
        text, seen, lines = texts[r.doc_id], set(), 0
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        for line in text.split("\n"):
            if line.strip(SPACE):
                lines += line in seen
                seen.add(line)
        runs = defaultdict(list)
        for i in range(len(words) - 4):
            runs[tuple(words[i:i + 5])].append(i)
        repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_pipeline_on_empty_and_clashing_tables(spark, scratch):
    """No rows; and made-up columns with names that the stages use themselves."""
    docs = spark.read.parquet(f"{ROOT}/documents.parquet")
    extra = docs.selectExpr("*", "7 as ids", "8 as n_tokens", "9 as copies", "10 as class_id", "11 as kept")
    extra.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    extra.limit(60).write.parquet(f"{scratch}/some/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
    result = corpus_pipeline.run(spark, f"{scratch}/some")
    assert result.count() > 0 and dict(result.dtypes)["ids"] == "array<int>"
