"""Which tokens of two tokenizers cover the same bytes, and how common each pair is in the corpus.

Each text is encoded by both. Places where both have a token boundary cut it into groups, and tokens
whose bytes overlap are linked. How many documents hold a pair of ids comes from an inverted index:
documents are numbered, and for each pair and range of numbers compressed bitmaps say which of them
hold it, one bitmap (plane) for each binary digit of how often they do. The planes' OR, counted over
all ranges, is the pair's document count; the bitmaps then carry it back to their documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aridity.llm.bpe import vocabulary_source
from aridity.llm.common import documents, kept, stored
from aridity.llm.token_counts import encoding

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Documents that a bitmap covers.
RANGE = 4096
#: Units, and links of units, that a Python worker remembers before it starts anew.
KEPT_UNITS, KEPT_LINKS = 400_000, 4_000_000
#: New units encoded in one go.
TOGETHER = 2000
#: Links of documents that a task gathers before it writes bitmaps.
GATHERED = 2_000_000
#: Characters of text aligned at a time.
BLOCK = 1 << 20
#: A text from a space or line break after a word up to the next such place.
UNITS = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*)?|\s+")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _spread(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, as many as its size says, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)


class Aligner:
    """Aligns texts unit by unit and remembers the units.

    As long as neither vocabulary joins a word to the space or line break after it, units can be
    encoded on their own. With other vocabularies the whole text is one unit.
    """

    def __init__(self, byte_source: str, piece_model: bytes) -> None:
        self.bytes = encoding(byte_source)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i).replace("▁", " ") for i in range(self.pieces.get_piece_size())]
        plain = [name for i, name in enumerate(names) if not self.pieces.is_byte(i)]
        self.strings = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.encode()
                        for i, name in enumerate(names)]
        self.split = (lambda text: [text]) if any(re.search(r"\S[ \n]| \n", p) for p in plain) else UNITS.findall
        self.space = self.pieces.piece_to_id("▁")
        self.width = len(names)  # a pair of ids as one number: the first times this plus the second
        self.lengths = np.zeros(self.bytes.n_vocab, np.int64), np.array([len(s) for s in self.strings])
        for token in self.bytes.token_byte_values():
            self.lengths[0][self.bytes.encode_single_token(token)] = len(token)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.names: list[str] = []
        self.learned = [np.zeros((0, 4), np.int64)], [np.zeros(0, bool)], [np.zeros(0, np.int64)]

    def encode_pieces(self, text: str) -> np.ndarray:
        """Ids of a text that begins with white space. The encoder puts a space before every text,
        which stands for the text's own or is taken off again."""
        if text == " ":
            return np.array([self.space])
        return np.array(self.pieces.encode(text[1:]) if text[0] == " " else self.pieces.encode(text)[1:], np.int64)

    def learn(self, units: list[str]) -> None:
        """Encode and align new units, many at once where all end in a word."""
        open_ = [u for u in units if u[-1].isspace()]
        whole = [u for u in units if not u[-1].isspace()]
        for group in [*(whole[i:i + TOGETHER] for i in range(0, len(whole), TOGETHER)), *([u] for u in open_)]:
            self.learn_together(group)

    def learn_together(self, units: list[str]) -> None:
        text = "".join(units)
        data, pieces = text.encode(), self.encode_pieces(text)
        wrong = b"".join(map(self.strings.__getitem__, pieces.tolist())) != data
        if wrong and len(units) > 1:
            self.learn_together(units[:len(units) // 2])
            self.learn_together(units[len(units) // 2:])
            return
        none = np.zeros(0, np.int64)
        ids = (none, none) if wrong else (self.bytes.encode_to_numpy(text, disallowed_special=()).astype(np.int64), pieces)
        end = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids, strict=True)]
        start = [e - length[i] for e, length, i in zip(end, self.lengths, ids, strict=True)]
        unit_ends = np.cumsum([len(u) if u.isascii() else len(u.encode()) for u in units])
        unit = [np.searchsorted(unit_ends, s, side="right") for s in start]
        first = np.searchsorted(end[1], start[0], side="right")
        overlaps = np.searchsorted(start[1], end[0]) - first
        links = np.repeat(ids[0], overlaps) * self.width + ids[1][_spread(first, overlaps)]
        shared = [np.isin(end[0], end[1]), np.isin(end[1], end[0])]
        per_unit = lambda which, weights=None: np.bincount(which, weights, len(units)).astype(np.int64)
        counts = np.column_stack([per_unit(unit[0]), per_unit(unit[1]), per_unit(unit[0], shared[0]),
                                  per_unit(unit[0], overlaps)])
        self.known |= {u: len(self.names) + i for i, u in enumerate(units)}
        self.names += self.described(ids, shared, counts)
        for kept_, new in zip(self.learned, (counts, np.full(len(units), wrong), links), strict=True):
            kept_.append(new)

    def described(self, ids: list[np.ndarray], shared: list[np.ndarray], counts: np.ndarray) -> list[str]:
        """The groups of each unit as text: first ids, a bar, second ids; groups parted by semicolons."""
        group = [np.cumsum(s) - s for s in shared]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        marks = np.concatenate([np.where(shared[0], "|", ","), np.where(shared[1], ";", ",")])[order].tolist()
        text = [f"{i}{m}" for i, m in zip(np.concatenate(ids)[order].tolist(), marks, strict=True)]
        ends = np.cumsum(counts[:, 0] + counts[:, 1]).tolist()
        return ["".join(text[i:j])[:-1] for i, j in zip([0, *ends], ends)]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """COUNTS and groups of each text, then for each of its pairs the text's index, the pair and
        how many links have it. All is empty for a text that is not given back."""
        if len(self.known) > KEPT_UNITS or len(self.learned[2][0]) > KEPT_LINKS:
            self.forget()
        split = [self.split(" " + t) if t else [] for t in texts]
        units = [u for s in split for u in s]
        if new := set(units).difference(self.known):
            self.learn(list(new))
            for parts in self.learned:
                parts[:] = [np.concatenate(parts)]
        (known_counts,), (wrong,), (links,) = self.learned
        begin = np.cumsum(known_counts[:, 3]) - known_counts[:, 3]
        unit = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        owner = np.repeat(np.arange(len(texts)), [len(s) for s in split])
        right = np.bincount(owner, wrong[unit], len(texts)) == 0
        unit, owner = unit[right[owner]], owner[right[owner]]
        counts = np.column_stack([np.bincount(owner, known_counts[unit, k], len(texts)) for k in range(4)]).astype(np.int64)
        ends = np.searchsorted(owner, np.arange(len(texts)), side="right").tolist()
        names = list(map(self.names.__getitem__, unit.tolist()))
        groups = [";".join(names[i:j]) for i, j in zip([0, *ends], ends)]
        sizes = known_counts[unit, 3]
        pairs = self.bytes.n_vocab * self.width
        keys = np.sort(np.repeat(owner, sizes) * pairs + links[_spread(begin[unit], sizes)])
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        return counts, groups, keys[begin] // pairs, keys[begin] % pairs, np.diff(np.append(begin, len(keys)))


def bitmaps(numbers: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Compressed bitmaps of the documents ``numbers`` that hold each pair, for every plane: pair,
    range, plane, documents (counted once, in plane 0) and bits.

    Fewer than a sixteenth of the documents of a range are stored as a list of 16-bit places, more
    as one bit for each place.
    """
    place, span = numbers % RANGE, numbers // RANGE
    order = np.lexsort((place, pairs, span))
    place, span, pairs, times = (x[order] for x in (place.astype("<u2"), span, pairs, times))
    begin = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (span[1:] != span[:-1])))
    group = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(pairs))))
    for plane in range(int(times.max()).bit_length()):
        held = (times >> plane) & 1 == 1
        own, sizes = place[held], np.bincount(group[held], minlength=len(begin))
        ends, data = np.cumsum(sizes), own.tobytes()
        bits = [data[2 * (e - n):2 * e] if n < RANGE // 16 else
                np.packbits(np.bincount(own[e - n:e], minlength=RANGE).astype(bool)).tobytes()
                for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
        used = np.flatnonzero(sizes) if plane else np.arange(len(begin))
        documents_held = np.bincount(group) if plane == 0 else np.zeros(len(begin), np.int64)
        yield (pairs[begin][used], span[begin][used], np.full(len(used), plane), documents_held[used],
               np.array(bits, object)[used])


def places(bits: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each document in each bitmap the index of the bitmap and the document's place."""
    full = np.array([len(b) == RANGE // 8 for b in bits], bool)
    lists, maps = np.flatnonzero(~full), np.flatnonzero(full)
    row = np.repeat(lists, [len(bits[i]) // 2 for i in lists])
    place = np.frombuffer(b"".join(bits[i] for i in lists), "<u2").astype(np.int64)
    packed = np.frombuffer(b"".join(bits[i] for i in maps), np.uint8).reshape(-1, RANGE // 8)
    more = np.unpackbits(packed, axis=1).nonzero()
    return np.append(row, maps[more[0]]), np.append(place, more[1])


INDEX = ("number long, n_a long, n_b long, n_groups long, n_links long, groups string, "
         "a int, b int, span long, plane int, n_docs long, bits binary")


def pair_index(docs: DataFrame, byte_source: str, piece_model: bytes, digest: bool) -> DataFrame:
    """Two kinds of rows from one pass over ``docs`` (``id``, ``text``): for each document its number,
    id, COUNTS and ``groups``; and the bitmaps of each pair ``a``, ``b``."""
    names = [column.split()[0] for column in INDEX.split(", ")]
    types = dict(zip(names, [pa.int64()] * 5 + [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int32(),
                                                 pa.int64(), pa.binary()], strict=True))

    def table(columns: dict, ids: pa.Array | None, id_type: pa.DataType) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        made = [pa.array(columns[n], types[n]) if n in columns else pa.nulls(size, types[n]) for n in names]
        return pa.RecordBatch.from_arrays([pa.nulls(size, id_type) if ids is None else ids, *made], ["id", *names])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(("aligner", hash(byte_source), hash(piece_model)), lambda: Aligner(byte_source, piece_model))
        gathered, size, kind = [], 0, pa.int64()

        def written() -> Iterator[pa.RecordBatch]:
            for pair, span, plane, held, bits in bitmaps(*map(np.concatenate, zip(*gathered, strict=True))):
                yield table({"a": pair // aligner.width, "b": pair % aligner.width, "span": span, "plane": plane,
                             "n_docs": held, "bits": bits}, None, kind)

        for batch in batches:
            kind, numbers, texts = batch["id"].type, batch["number"].to_numpy(), batch["text"]
            lengths = np.cumsum(pa.compute.utf8_length(texts).fill_null(0).to_numpy())
            first = 0
            while first < len(texts):
                before = lengths[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(lengths, before + BLOCK)))
                counts, groups, owner, pair, times = aligner.align([t or "" for t in texts[first:last].to_pylist()])
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                own = numbers[first:last]
                yield table({"number": own, **dict(zip(COUNTS, counts.T, strict=True)), "groups": groups},
                            batch["id"][first:last], kind)
                if len(pair):
                    gathered.append((own[owner], pair, times))
                    size += len(pair)
                if size > GATHERED:
                    yield from written()
                    gathered, size = [], 0
                first = last
        if gathered:
            yield from written()

    numbered = docs.select("id", F.monotonically_increasing_id().alias("number"), "text")
    kind = numbered.schema["id"].dataType.simpleString()
    return numbered.mapInArrow(index, f"id {kind}, {INDEX}")


def link_scores(index: DataFrame) -> DataFrame:
    """For each document ``number`` with links ``n_best`` and ``count_sum``, by way of the bitmaps."""
    held = index.where("a is not null").select("a", "b", "span", "plane", "n_docs", "bits")
    counts = held.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    best = F.max("count").over(Window.partitionBy("a"))
    counts = counts.withColumn("is_best", (F.col("count") == best).cast("long"))

    def score(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, RANGE), np.int64)
        for batch in batches:
            row, place = places(batch["bits"].to_pylist())
            links = np.left_shift(1, batch["plane"].to_numpy().astype(np.int64))
            for total, value in zip(sums, (1, batch["is_best"].to_numpy(), batch["count"].to_numpy()), strict=True):
                np.add.at(total, place, (links * value)[row])
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(key[0].as_py() * RANGE + used), pa.array(sums[1][used]),
                                          pa.array(sums[2][used])], ["number", "n_best", "count_sum"])

    return (held.join(counts, ["a", "b"]).select("span", "plane", "bits", "count", "is_best")
            .groupBy("span").applyInArrow(score, "number long, n_best long, count_sum long"))


def aligned_tokens(docs: DataFrame, byte_source: str, piece_model: bytes, digest: bool = False) -> DataFrame:
    """Alignment of each row of ``docs`` (``id``, ``text``) by a byte-level BPE and a piece model.

    Returns ``id``, tokens by each (``n_a``, ``n_b``), ``n_groups``, ``n_links`` (pairs of overlapping
    tokens), ``groups`` (``a1,a2|b1;a3|b2,b3``, or its SHA-256 with ``digest``, as it is several times
    longer than the text), ``n_best`` (links that no other partner of their first id beats in number
    of documents) and ``count_sum`` (documents that hold the pair, summed over the links).

    Null and empty texts have no tokens; neither have texts that a tokenizer does not give back, such
    as those with the sign that stands for a space. Rows with equal or null ids count separately.
    """
    index = stored(pair_index(docs, byte_source, piece_model, digest))
    found = index.where("number is not null").select("id", "number", *COUNTS, "groups")
    return (found.join(link_scores(index), "number", "left")
            .select("id", *COUNTS, "groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]))


def piece_model(folder: str | None = None, name: str = PIECE_TOKENIZER) -> bytes:
    """Content of a piece model in ``folder`` (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of every document by both tokenizers, with a digest of its groups."""
    docs = documents(spark, root).select(F.col("doc_id").alias("id"), "text")
    return (aligned_tokens(docs, vocabulary_source(name=BYTE_TOKENIZER), piece_model(), digest=True)
            .withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"}))
