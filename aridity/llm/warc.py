"""Web archives (WARC 1.1) of stored pages, with repeated payloads as revisit records.

Every record is a gzip member of its own, as readers of web archives expect, so that one record
can be read from its offset without unpacking the rest. Spark's text writer puts the members of a
partition one after the other. Reading unpacks one record at a time.

Only headers are shuffled to find repeated payloads: they are grouped by payload digest, and
the record with the smallest id of each group stays a response. The archives are written with
fresh headers, in which the other records of the group are revisits that name the response.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from aridity.llm.common import shared_folder, stored

BREAK = "\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Size of an archive file before compression, about, so that a file fits a task.
FILE_BYTES = 32 << 20
#: The zero byte at which gzip members end, written by Spark between rows.
LAST_BYTE = "\0"
#: Rows read from an archive are passed on once their payloads take this much.
BATCH_BYTES = 8 << 20
#: What a record's headers take, about.
HEAD_BYTES = 700


def revisits(pages: DataFrame, shortest: int = 100) -> DataFrame:
    """``page_id`` and ``refers_to`` of the pages whose payload an earlier id also has.

    Payloads under ``shortest`` bytes are not worth a reference and never revisit.
    """
    headers = (pages.select("page_id", F.sha2(payload_of(), 256).alias("digest"),
                            F.octet_length(payload_of()).alias("n_bytes"))
               .where(F.col("n_bytes") >= shortest).drop("n_bytes"))
    repeated = (headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    return headers.join(repeated, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def payload_of() -> Column:
    return F.coalesce("html", F.lit(""))


def warc_record() -> Column:
    """The record of a row with ``page_id``, ``url``, ``html`` and ``refers_to``: a revisit
    without payload where the last is not null, else a response."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(payload_of()))
    # A line break inside a URL would end its header.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    return F.concat(
        F.lit("WARC/1.1" + BREAK),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2(payload_of(), 256))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(IDENTICAL_PAYLOAD)),
                                 line("WARC-Refers-To", urn(F.col("refers_to"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(BREAK), block, F.lit(2 * BREAK))


@F.arrow_udf(BinaryType())
def gzip_member(records: pa.Array) -> pa.Array:
    """Each record as a gzip member without its last byte.

    A member ends with the four bytes of its length, the highest last, which is zero for
    records under 16 MB. Larger ones are followed by an empty member, which ends with zero too.
    """
    def packed(record: bytes) -> bytes:
        member = gzip.compress(record, 6, mtime=0)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    return pa.array([packed(r.as_py()) for r in records], pa.binary())


def write_archives(pages: DataFrame, path: str, shortest: int = 100) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``; null is empty) as archives below ``path``,
    each repeated payload once.

    Pages are dealt over the files by chance, as many to each as make up FILE_BYTES on average.
    """
    usual = pages.agg(F.avg(F.octet_length(payload_of()))).first()[0] or 0
    (pages.select("page_id", "url", "html").join(revisits(pages, shortest), "page_id", "left")
     .select(gzip_member(warc_record().cast("binary")).cast("string")).write.option("lineSep", LAST_BYTE)
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (usual + HEAD_BYTES)))).text(path))


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record."""
    with gzip.open(io.BytesIO(archive)) as unpacked:
        while unpacked.readline():
            lines = iter(lambda: unpacked.readline().decode().removesuffix(BREAK), "")
            headers = dict(line.split(": ", 1) for line in lines)
            yield headers, unpacked.read(int(headers["Content-Length"]))
            unpacked.read(len(2 * BREAK))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``. Revisits have no payload of their
    own. A payload that does not fit its digest is an error; ``with_payload=False`` leaves the
    payloads out after this check."""
    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)], names)

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for file in (f for batch in batches for f in batch.column(0)):
            for headers, block in _records(file.as_py()):
                payload = block.partition(b"\r\n\r\n")[2] if headers["WARC-Type"] == "response" else None
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
                rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                             headers["WARC-Type"], number(headers.get("WARC-Refers-To")), digest,
                             None if payload is None else len(payload), payload if with_payload else None))
                size += HEAD_BYTES + len(block)
                if size >= BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows)

    fields = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
              "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    names, kinds = list(fields), list(fields.values())
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
            .mapInArrow(parse, "page_id long, url string, record_type string, refers_to long, "
                               "payload_digest string, payload_bytes long, payload binary"))


def resolved(records: DataFrame) -> DataFrame:
    """Records in which revisits have the payload, and its length, of the response they name. Only
    revisits and the responses named by them are joined."""
    revisit = F.col("record_type") == "revisit"
    responses = (records.where(~revisit).dropDuplicates(["page_id"])
                 .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"),
                         F.col("payload").alias("full")))
    joined = (records.where(revisit).join(responses, "refers_to", "left")
              .withColumns({"payload_bytes": F.col("full_bytes"), "payload": F.col("full")}))
    return records.where(~revisit).unionByName(joined.select(records.columns))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all stored pages as archives in the shared folder and read every record back."""
    path = shared_folder(spark)
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    # Stored without payloads, so that the archives are unpacked once.
    return resolved(stored(read_archives(spark, path, with_payload=False))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
