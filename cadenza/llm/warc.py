"""WARC archives in which each distinct payload is stored once.

Pages with equal payloads become one response record and revisit records that
refer to it. Headers alone are shuffled to find the copies; the archives are
gzip-compressed text files written and read by Spark.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.storage import numbered
from cadenza.session import ship_package

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
RECORDS_A_FILE = 50_000
RECORD_COLUMNS = (
    "record_id string, page string, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to string, payload string"
)


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes: five hex digits give four base32 digits."""
    digest = F.sha1(text)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, smallest_payload: int = 0) -> DataFrame:
    """``pages(page_id, url, html)`` with digest, record type and the record referred to.

    Of rows with equal payloads, the one with the largest ``page_id`` is the
    response and the others revisit it; of rows that also share that id, one is
    the response. Payloads of fewer than ``smallest_payload`` bytes are always
    responses. A null payload is an empty one. Other columns are left out.
    """
    stored = numbered(
        pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
            {"payload_digest": base32_sha1(F.col("html")), "payload_bytes": F.octet_length("html").cast("long")}
        ),
        "warc-pages",
    )
    record = F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), "row_id")
    headers = stored.where(F.col("payload_bytes") >= smallest_payload).select("payload_digest", "row_id", "page_id", record.alias("record"))
    original = headers.groupBy("payload_digest").agg(F.max(F.struct("page_id", "row_id", "record")).alias("original"))
    revisits = (
        headers.join(original, "payload_digest")
        .where("row_id <> original.row_id")
        .select("row_id", F.col("original.record").alias("refers_to"))
    )
    return stored.join(revisits, "row_id", "left").select(
        record.alias("record_id"), "url", "payload_digest", "payload_bytes", "refers_to",
        F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"),
    )


def write_archives(resolved: DataFrame, path: str, written_at: str) -> None:
    """Write the rows of :func:`resolve_revisits` as ``*.txt.gz`` archives of WARC 1.1 records.

    ``written_at`` is the date of the new records, as in 2024-01-31T00:00:00Z.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"),
    )
    body = F.concat(http, F.coalesce("html", F.lit("")))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.lit(f"WARC-Date: {written_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), "refers_to", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    )
    resolved.select(F.concat(lines, F.lit("\r\n\r\n"), body).alias("value")).write.option(
        "maxRecordsPerFile", RECORDS_A_FILE
    ).text(path, compression="gzip", lineSep=RECORD_END)


def _records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, which is unpacked piece by piece."""
    unpack, held, at = zlib.decompressobj(wbits=31), bytearray(), 0
    view = memoryview(archive)

    def more(n: int) -> bool:
        nonlocal at
        while len(held) < n and at < len(view):
            held.extend(unpack.decompress(view[at : at + 65536]))
            at += 65536
        return len(held) >= n

    while more(1):
        size = 4096
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more(size):
                raise ValueError("an archive ends within a record's header")
            size *= 2
        fields = dict(x.split(": ", 1) for x in held[:end].decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        if not more(end + 4 + length + 4):
            raise ValueError(f"the record {fields['WARC-Record-ID']} is cut short")
        http, _, payload = bytes(held[end + 4 : end + 4 + length]).partition(b"\r\n\r\n")
        del held[: end + 4 + length + 4]
        revisit = fields["WARC-Type"] == "revisit"
        record = fields["WARC-Record-ID"][1:-1]
        yield {
            "record_id": record,
            "page": record.removeprefix("urn:page:").rpartition(":")[0] or None,
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if revisit
            else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "refers_to": fields["WARC-Refers-To"][1:-1] if revisit else None,
            "payload": None if revisit else payload.decode(),
        }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``.

    Size and digest of a response are computed from the payload that was read;
    a revisit carries those of the response. ``payloads=False`` leaves the
    payload null. A damaged archive raises an error.
    """
    ship_package(spark)
    schema = pa.schema([
        (name, pa.int64() if kind == "long" else pa.string())
        for name, kind in (x.split() for x in RECORD_COLUMNS.split(", "))
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for row in _records(archive.as_py()):
                    size += row["payload_bytes"]
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) == 5000 or size > 1 << 25:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, RECORD_COLUMNS)
