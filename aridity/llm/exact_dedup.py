"""Exact duplicates by Grace hash partitioning.

Texts are hashed to partitions; a partition that does not fit its table is split into spill
files by further bits of the hash, again and again, until each part fits. The table uses
open addressing and compares complete texts, so equal hashes alone never make a duplicate.
Each input task first removes its own copies, so a text that fills a third of the corpus
reaches its partition once per task.
"""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.llm.common import documents

#: hash of the text, id that stays, copies so far, text
Record = tuple[int, int, int, bytes]
#: Stands for a missing id, which any other outdoes.
NO_ID = -2**63
FAN_BITS = 4
_HEAD = "<QqqQ"


class TextTable:
    """Open-addressing table from complete texts to the largest id and the number of copies."""

    def __init__(self) -> None:
        self.slots, self.records, self.n_bytes = [-1] * 1024, [], 0

    def add(self, record: Record) -> None:
        code, key, n, text = record
        at = self._slot(code, text)
        if (i := self.slots[at]) >= 0:
            _, kept, copies, _ = self.records[i]
            self.records[i] = code, max(key, kept), copies + n, text
            return
        self.slots[at] = len(self.records)
        self.records.append(record)
        self.n_bytes += len(text) + 200
        if 2 * len(self.records) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, (code, _, _, text) in enumerate(self.records):
                self.slots[self._slot(code, None)] = i

    def _slot(self, code: int, text: bytes | None) -> int:
        """The slot that holds the text, or else the free one where it belongs."""
        mask = len(self.slots) - 1
        at = code & mask
        while (i := self.slots[at]) >= 0:
            if text is not None and self.records[i][0] == code and self.records[i][3] == text:
                break
            at = (at + 1) & mask
        return at


def distinct_texts(records: Iterable[Record], budget: int, level: int = 0) -> Iterator[Record]:
    """One record per distinct text, holding at most about ``budget`` bytes of texts at once.

    Spill files belong to the running task and are gone when it ends.
    """
    table, records = TextTable(), iter(records)
    for record in records:
        table.add(record)
        if table.n_bytes > budget and (level + 1) * FAN_BITS <= 32:
            break
    else:
        yield from table.records
        return
    files = [tempfile.TemporaryFile() for _ in range(1 << FAN_BITS)]
    try:
        for part in (table.records, records):
            for code, key, n, text in part:
                file = files[code >> (60 - level * FAN_BITS) & (1 << FAN_BITS) - 1]
                file.write(struct.pack(_HEAD, code, key, n, len(text)) + text)
            table = None
        for i, file in enumerate(files):
            file.seek(0)
            yield from distinct_texts(_reread(file), budget, level + 1)
            file.close()
    finally:
        for file in files:
            file.close()


def _reread(file) -> Iterator[Record]:
    while head := file.read(struct.calcsize(_HEAD)):
        code, key, n, length = struct.unpack(_HEAD, head)
        yield code, key, n, file.read(length)


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     budget: int = 64 << 20) -> DataFrame:
    """One row per distinct text: its SHA-256, the largest key that has it, and its rows.

    A null text counts as empty. A null key stays only where no row of the group has one.
    ``budget`` bounds the bytes of texts a task holds.
    """
    def merge(batches: Iterable[pa.RecordBatch], digest: bool) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[Record]:
            for batch in batches:
                for key, n, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                    text = text.as_py()
                    yield xxhash.xxh3_64_intdigest(text), key, n, text

        rows, size = [], 0
        for _, key, n, text in distinct_texts(records(), budget):
            rows.append((key, n, hashlib.sha256(text).hexdigest() if digest else text))
            size += len(text) if not digest else 100
            if size > 4 << 20:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        keys, counts, texts = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64()),
                                           pa.array(texts)], ["keep_id", "group_size", "text"])

    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    per_task = (docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)), F.lit(1).cast("long"), content)
                .mapInArrow(lambda b: merge(b, False), "keep_id long, group_size long, text binary"))
    return (per_task.repartition(F.xxhash64("text"))
            .mapInArrow(lambda b: merge(b, True), "keep_id long, group_size long, text string")
            .select(F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "group_size", F.col("text").alias("text_sha256")))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its group of equal texts: the key that stays (the largest), the size of
    the group, and whether this row stays. Rows that repeat a key are members like others; rows
    without a key stay where the whole group has none."""
    repeated = duplicate_groups(docs, key, text).where("group_size > 1")
    rows = docs.select(F.col(key), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"))
    return (rows.join(repeated, "text_sha256", "left")
            .select(key, F.coalesce("keep_id", key).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce("keep_id", key).eqNullSafe(F.col(key)).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(documents(spark, root))
