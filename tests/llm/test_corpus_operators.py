"""Corpus operators against brute force, round trips and held-out accuracy. All texts here are
made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aridity.llm import (bpe, exact_dedup, language, licenses, line_dedup, mixing, near_duplicates,
                         quality, token_counts, warc)
from aridity.llm.common import shared_folder
from tests.conftest import table_dir

SCHEMA = "doc_id long, text string, lang string, source string, copies int"
ODD = [None, "", " ", "\n", "a", "é日本語", " x y", "two words", "<|endoftext|> x<|endoftext|>",
       "same line of the text that is long enough to count\n" * 7, "word " * 3000, "é" * 5000]


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["rain", "drought", "river", "field", "cloud", "Été", "dry,", "x1"]) +
                    str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, near copies and shared lines; one source holds most rows. The column
    ``copies`` has the name of a result."""
    rng, texts = random.Random(3), list(ODD)
    base = words(rng, 120)
    texts += [base] * 9
    for _ in range(12):
        near = base.split()
        near[rng.randrange(120)] = "changed"
        texts.append(" ".join(near))
    shared = "A line that many documents have in common, 1234"
    texts += [f"{words(rng, 30)}\n\t{shared.upper() if i % 2 else shared} \n{words(rng, 8)}" for i in range(8)]
    texts += [words(rng, rng.randrange(1, 90)) for _ in range(30)]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else "big" if i % 3 else f"s{i % 5}", i)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_exact_copies_keep_the_largest_id(docs, nothing):
    texts, groups = texts_of(docs), defaultdict(list)
    for key, text in texts.items():
        groups[text].append(key)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        group = groups[texts[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), max(group) == r["doc_id"])
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_spilled_partitions_hold_the_same_texts():
    """Texts with equal hashes but different content stay apart, also after spilling."""
    records = [(i % 5 << 60 | i % 3, i, 1, b"%d" % (i % 50) * 20) for i in range(900)]
    whole = exact_dedup.distinct_texts(records, 1 << 30)
    spilled = list(exact_dedup.distinct_texts(records, 2000))
    assert sorted(spilled) == sorted(whole)
    assert sum(r[2] for r in spilled) == 900


def test_shared_lines_stay_in_one_document(docs, nothing):
    texts, holders = texts_of(docs), defaultdict(set)
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(upper)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    goes = lambda doc, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and max(holders[key(line)]) != doc
    found = (docs.join(line_dedup.keep_bitmaps(docs), "doc_id", "left")
             .select("doc_id", line_dedup.kept_lines(F.col("text"), F.col("keep")).alias("lines"),
                     line_dedup.lines_lost(F.col("keep")).alias("lost")).collect())
    assert sum(r["lost"] for r in found) > 5
    for r in found:
        lines = texts[r["doc_id"]].split("\n")
        kept = [line for line in lines if not goes(r["doc_id"], line)]
        assert (r["lines"], r["lost"]) == (kept, len(lines) - len(kept))
    assert line_dedup.keep_bitmaps(nothing).count() == 0


def test_bitmaps_reach_beyond_their_first_word(spark):
    common = "this made up line is in every one of the documents"
    long = "\n".join(common if i % 70 == 69 else str(i) for i in range(300))
    docs = spark.createDataFrame([(i, long if i < 2 else common) for i in range(6)], "doc_id long, text string")
    found = (docs.join(line_dedup.keep_bitmaps(docs), "doc_id", "left").where("doc_id = 0")
             .select(line_dedup.kept_lines(F.col("text"), F.col("keep"))).first()[0])
    assert found == [str(i) for i in range(300) if i % 70 != 69]


def test_near_duplicates_equal_all_pairs(docs, nothing):
    texts, sets = texts_of(docs), defaultdict(list)
    for doc, text in texts.items():
        w = text.encode().split()
        if w:
            sets[frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))].append(doc)
    root, n = {s: min(ids) for s, ids in sets.items()}, Counter()
    pairs = [(a, b) for a in sets for b in sets if a is not b and 5 * len(a & b) >= 4 * len(a | b)]
    for a, _ in pairs:
        n[a] += 1
    for _ in sets:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    expected = {doc: (root[s], n[s]) for s, ids in sets.items() for doc in ids}
    found = near_duplicates.near_duplicates(docs, trees=24, recall=0.99999).collect()
    assert len(pairs) > 100
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {
        doc: expected.get(doc, (doc, 0)) for doc in texts}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_blocks_of_one_prefix_count_each_link_once():
    rng = np.random.default_rng(1)
    base = np.arange(100, dtype=np.uint64)
    members = [(i, {5, 9}, np.unique(np.where(rng.random(100) < 0.05, rng.integers(1000, 9000, 100), base)
                                     .astype(np.uint64))) for i in range(30)]
    near = lambda a, b: 5 * len(np.intersect1d(a, b)) >= 4 * len(np.union1d(a, b))
    expected = Counter(a[0] for a in members for b in members if a[0] != b[0] and near(a[2], b[2]))
    found = Counter()
    for left, right in ((members[:13], []), (members[13:], []), (members[:13], members[13:])):
        for prefix in (5, 9):
            for doc, _, n in near_duplicates.compared(prefix, left, right, 0.8):
                found[doc] += n
    assert +found == expected


def test_tokens_equal_the_library_and_decode_back(docs, nothing):
    source = bpe.vocabulary_source()
    library, texts = Tokenizer.from_str(source), texts_of(docs)
    ids = bpe.token_ids(F.col("text"), source)
    found = (docs.select("doc_id", ids.alias("ids"), token_counts.n_tokens(F.col("text"), source, 64).alias("n"))
             .select("*", bpe.token_text(F.col("ids"), source).alias("back")).collect())
    for r in found:
        expected = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert (r["ids"], r["n"], r["back"]) == (expected, len(expected), texts[r["doc_id"]])
    assert nothing.select(ids).count() == 0


def test_chunks_splice_without_a_trace():
    source, rng = bpe.vocabulary_source(), random.Random(5)
    library, coder = Tokenizer.from_str(source), token_counts.encoding(source)
    for _ in range(200):
        text = "".join(rng.choice("ab '\n\t<|>endoftxé日l\x1c ") for _ in range(rng.randrange(400)))
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_tokens(text, coder, 16, 4) == expected


def test_languages_of_held_out_documents(spark, docs, nothing):
    root = table_dir("sf0.01")
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = [r for r in language.predicted_languages(spark, root).collect() if r["held_out"]]
    assert np.mean([known[r["doc_id"]] == r["lang_pred"] for r in found]) > 0.98
    model = language.train(["the river", "der fluss"], ["en", "de"])
    rows = docs.select("text", language.language_of(F.col("text"), model).alias("f")).collect()
    for r in rows:
        has_letter = any(c.isalpha() for c in r["text"] or "")
        assert (r["f"]["lang"] in model.languages) if has_letter else (r["f"] == ("und", 0.0))
        assert 0 <= r["f"]["score"] <= 1
    assert language.fit_languages(nothing) is None


def test_rule_statistics_equal_plain_counts(docs):
    for r in docs.select("text", quality.rule_statistics(F.col("text")).alias("s")).collect():
        text = r["text"] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(r["s"])[:5] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                                     len(lines) - len(set(lines)), len(covered))


def test_quality_agrees_with_labels(spark):
    root = table_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = quality.document_quality(spark, root).where("not base_failed").join(labels, "doc_id")
    share = {r["quality"]: r["kept"] for r in
             found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.99 and share[0] < 0.2


def test_mix_reaches_targets_in_whole_copies(docs, nothing):
    found = mixing.mixed_copies(docs).collect()
    texts, sources = texts_of(docs), {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target, largest = Counter(), {}, Counter()
    for r in found:
        s = sources[r["doc_id"]]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]])) and 0 <= r["copies"] <= 3
        taken[s] += r["copies"] * r["size"]
        target[s], largest[s] = r["target"], max(largest[s], r["size"])
    assert len(found) == len(texts)
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert sorted(mixing.mixed_copies(docs).collect()) == sorted(found)
    assert mixing.mixed_copies(nothing).count() == 0


def test_targets_of_many_sources(spark):
    """Names beyond ASCII, null, sources without words and many that are full, in any order."""
    rng = random.Random(5)
    total = {f"{rng.choice('aZé日')}{i}": int(rng.paretovariate(0.5)) for i in range(900)} | {None: 40, "": 0, "none": 0}
    rows = [(s, n - n // 2, 1) for s, n in total.items()] + [(s, n // 2, 1) for s, n in total.items()]
    names = sorted(total.keys() - {None}) + [None]
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    # The share of a unit of weight at which all targets add up to all words.
    low, high = 0.0, float(sum(total.values()))
    for _ in range(200):
        share = (low + high) / 2
        enough = sum(min(3 * total[s], share * weight[s]) for s in names) > sum(total.values())
        low, high = (low, share) if enough else (share, high)
    rng.shuffle(rows)
    sizes = spark.createDataFrame(rows, "source string, size long, n long").repartition(7)
    found = {r["source"]: r for r in mixing.source_targets(sizes).collect()}
    assert found.keys() == total.keys()
    for s in names:
        assert found[s]["source_size"] == total[s]
        assert found[s]["target"] == pytest.approx(min(3 * total[s], high * weight[s]))


def test_licences_are_found_in_lines_and_paragraphs(spark):
    full = licenses.TEMPLATES["MIT"][1]
    rows = [(0, None, []), (1, "", []), (2, "no licence here", []),
            (3, "Some text.\nReleased under the MIT license", ["MIT"]),
            (4, "a\n\n" + full.replace(", ", ",\n") + "\n\nb\nLicensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"])]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    found = {r[0]: r[1] for r in docs.select("doc_id", licenses.license_spans(F.col("text")).alias("s")).collect()}
    assert {k: [s["license"] for s in v] for k, v in found.items()} == {r[0]: r[2] for r in rows}
    assert rows[3][1][found[3][0]["start"]:found[3][0]["end"]] == "Released under the MIT license"


def test_archives_give_back_every_payload(spark):
    trap = "é" * 60 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [(i, "http://a/\nb", trap + "z" * (i // 3)) for i in range(9)] + [(20, None, None), (21, "u", "short"), (22, "u", "short")]
    path = shared_folder(spark)
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r["page_id"]: r for r in warc.resolved(warc.read_archives(spark, path)).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload, first = (html or "").encode(), page // 3 * 3
        r = found[page]
        assert bytes(r["payload"]) == payload and r["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert r["refers_to"] == (first if page < 9 and page != first else None)
    empty = shared_folder(spark)
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_every_record_is_a_gzip_member(spark):
    """Also records over 16 MB, whose length does not end with a zero byte."""
    path, pages = shared_folder(spark), [(1, "u", "a" * 200), (2, "u", "b" * (17 << 20)), (3, "u", "a" * 200), (4, "u", "é")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    members = []
    for file in spark.read.format("binaryFile").load(path).collect():
        rest = bytes(file["content"])
        while rest:
            one = zlib.decompressobj(31)
            members.append(one.decompress(rest))
            assert one.eof
            rest = one.unused_data
    records = [m for m in members if m]
    assert len(records) == len(pages) and len(members) == len(pages) + 1
    assert all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in records)
    lengths = {r["page_id"]: r["payload_bytes"] for r in warc.resolved(warc.read_archives(spark, path)).collect()}
    assert lengths == {1: 200, 2: 17 << 20, 3: 200, 4: 2}
