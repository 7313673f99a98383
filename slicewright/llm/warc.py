"""Web archives: writing pages as WARC records and reading them back.

Every record is a gzip member of its own, so an archive can be read from any
record on.  A payload that an earlier page already has becomes a ``revisit``
record, which names that page and leaves the payload out.

Both directions go through Spark's own file formats and so reach any storage
that Spark reaches.  The text format writes raw bytes and ends each row with a
separator; the separator is a zero byte, which is also the last byte of a gzip
member of a record of less than 16 MiB.  Larger ones are followed by an empty member,
which ends with a zero byte too.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.llm.tables import read_table
from slicewright.session import new_run_folder

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("archive string, offset long, record_type string, record_id string, refers_to string, target_uri string, "
           "payload_digest string, payload_bytes long, valid boolean, payload binary")
RECORD_START = b"WARC/"
MEMBER_START = re.compile(rb"\x1f\x8b\x08")
CHUNK = 1 << 16
ARCHIVE_RECORDS = 5_000


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def with_first(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``first_id``, the smallest ``page_id`` with the same ``html``; null on that page itself.

    Payloads of fewer than ``min_bytes`` have none.  A page without an id refers
    to the first that has one.
    """
    pages = pages.withColumn("digest", F.sha2("html", 256))
    firsts = (pages.where(F.octet_length("html") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "first_id"))
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return pages.join(firsts, "digest", "left").withColumn("first_id", first).drop("digest")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0, captured_at: datetime | None = None) -> None:
    """Write one record per page to new archives in ``folder``.

    A null html is an empty payload; a null url leaves the target out.  Record
    ids are ``<urn:page:ID>``, so pages that share an id share the record id, and
    rows that repeat the first page of a payload all keep it.
    """
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                         F.coalesce(F.col(html), F.lit("")).alias("html"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [member(page_record(date=date, **row)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["member"])

    (with_first(pages, min_revisit_bytes).mapInArrow(members, "member binary")
     .select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def page_record(page_id, url: str | None, html: str, first_id, date: str) -> bytes:
    """A response, or a revisit of the page ``first_id``, as an uncompressed record."""
    payload = html.encode()
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block += payload if first_id is None else b""
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Refers-To": None if first_id is None else f"<urn:page:{first_id}>",
        "WARC-Profile": None if first_id is None else SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, ""))
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member without its last byte, a zero that the row separator puts back.

    That byte is not zero for records of 16 MiB or more, which an empty member follows.
    """
    packed = gzip.compress(data, 6, mtime=0)
    return packed[:-1] if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0)[:-1]


class Record(NamedTuple):
    offset: int
    fields: dict[str, str]  # names in lower case
    block: bytes
    complete: bool


def records(archive: bytes) -> Iterator[Record]:
    """The records of an archive in order, one gzip member after another.

    Members are unpacked piece by piece.  The header's Content-Length frames the
    block, whatever follows it.  Empty members are no records.  A damaged member gives a
    record that is not ``complete``, and reading goes on at the next member that
    starts with a record.
    """
    view, at, lost = memoryview(archive), 0, False
    while at < len(view):
        if view[at] == 0:  # zero padding between members
            at += 1
            continue
        start, unpacker, head, fields, block, need = at, zlib.decompressobj(31), b"", None, bytearray(), 0
        try:
            while not unpacker.eof and at < len(view):
                piece = unpacker.decompress(view[at:at + CHUNK])
                at = min(at + CHUNK, len(view)) - len(unpacker.unused_data)
                if fields is None:
                    head += piece
                    if lost and not head.startswith(RECORD_START[:len(head)]):
                        raise ValueError("no record")
                    top, end, piece = head.partition(b"\r\n\r\n")
                    if not end:
                        continue
                    fields = _fields(top)
                    need = int(fields["content-length"])
                block += piece[:need - len(block)]
            intact = unpacker.eof
        except (zlib.error, KeyError, ValueError):
            intact = False
        if fields or not (lost or intact and not head):
            yield Record(start, fields or {}, bytes(block), intact and fields is not None and len(block) == need)
        lost = not intact
        if lost:
            following = MEMBER_START.search(view, start + 1)
            at = following.start() if following else len(view)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def describe(record: Record) -> dict:
    """The record's row: its payload, the payload's size and whether the digests hold.

    The size and digest of a revisit are those of the payload it stands for.
    """
    fields, block = record.fields, record.block
    http = fields.get("content-type", "").startswith("application/http")
    head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    digests = [("warc-block-digest", block), *([] if revisit else [("warc-payload-digest", payload)])]
    valid = record.complete and all(fields[name] == f"sha1:{sha1(data)}" for name, data in digests if name in fields)
    size = _fields(head).get("content-length", "") if revisit else ""
    return {
        "offset": record.offset, "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or (None if revisit else sha1(payload)),
        "payload_bytes": int(size) if size.isdigit() else None if revisit else len(payload),
        "valid": valid, "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``; see ``describe``.

    One task reads an archive from start to end, so archives should stay below
    a few hundred megabytes.  Rows that fail a digest, or end early, have
    ``valid`` false.  ``payloads=False`` checks payloads without returning them.
    """
    schema = spark.createDataFrame([], RECORDS).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_arrow = pa.schema([(f.name, {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}.get(
            f.dataType.typeName(), pa.string())) for f in schema])
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for row in map(describe, records(content.as_buffer())):
                    size += len(row["payload"] or b"")
                    rows.append({"archive": path.as_py(), **row, "payload": row["payload"] if payloads else None})
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, to_arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, to_arrow)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, schema)


def archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared work folder and describe each from what is read back."""
    pages = read_table(spark, tables_dir, "pages")
    folder = new_run_folder(spark, "archives")
    write_archives(pages, folder)
    number = lambda name: F.regexp_extract(name, "^<urn:page:(.+)>$", 1).try_cast(pages.schema["page_id"].dataType)
    return read_archives(spark, folder, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "valid")
