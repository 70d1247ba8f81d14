"""WARC archives written and read as Spark jobs.

Each record is a gzip member of its own, so archives can be read from any record on. Pages whose content
was stored before become ``revisit`` records, which name the page that has it and carry no content.

Archives are written by Spark's own text writer: a record's bytes are one "line". That way a lost executor
or a repeated task never leaves half an archive or two copies, on any file system Spark can write to.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.common import WorkTables, read_columns

# Smaller contents aren't worth a reference.
SMALLEST_REVISIT = 100
RECORDS_PER_ARCHIVE = 1_000
CHUNK = 1 << 16

_EMPTY_MEMBER = zlib.compressobj(1, zlib.DEFLATED, 31).flush()
_ID = "urn:page:{}"
_PAGE = re.compile(r"<urn:page:(-?\d+)>")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Every gzip member ends with its length in four bytes, the last one zero below 16 MB. The text writer puts
# a separator after each line: it is that last byte.
_SEPARATOR = "\x00"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record; a ``revisit`` of page ``refers_to`` if given, else a ``response``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": None if page_id is None else f"<{_ID.format(page_id)}>",
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Refers-To": None if refers_to is None else f"<{_ID.format(refers_to)}>",
        "WARC-Profile": None if refers_to is None else _REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    out = squeeze.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + squeeze.flush()
    return out if out.endswith(b"\x00") else out + _EMPTY_MEMBER


def members(archive: bytes) -> Iterator[bytes]:
    """Contents of an archive's gzip members in turn, decompressed chunk by chunk."""
    view, at = memoryview(archive), 0
    while at < len(view):
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            chunk = view[at : at + CHUNK]
            parts.append(inflate.decompress(chunk))
            at += len(chunk)
        at -= len(inflate.unused_data)
        if content := b"".join(parts):
            yield content


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, by lower-case name, and the block that ``Content-Length`` frames."""
    head, gap, rest = content.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    size = int(fields.get("content-length", -1))
    if not (gap and lines[0].startswith("WARC/") and 0 <= size <= len(rest) and rest[size:] == b"\r\n\r\n"):
        raise ValueError("a record isn't framed by its content length")
    return fields, rest[:size]


def read_record(content: bytes) -> tuple:
    """The columns of :func:`read_archives` for one record; raises if a digest doesn't fit."""
    fields, block = parse_record(content)
    http, _, payload = block.partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    digest, whole = (fields.get(f"warc-{x}-digest", "").removeprefix("sha256:") for x in ("payload", "block"))
    stored = fields["warc-type"] != "revisit"
    if whole != hashlib.sha256(block).hexdigest() or stored and digest != hashlib.sha256(payload).hexdigest():
        raise ValueError(f"record {fields.get('warc-record-id')} doesn't fit its digest")
    page, other = (_PAGE.fullmatch(fields.get(f, "")) for f in ("warc-record-id", "warc-refers-to"))
    return (
        page and int(page[1]), fields.get("warc-target-uri"), fields["warc-type"], other and int(other[1]),
        int(size[1]) if size else len(payload), digest, payload if stored else None,
    )


def write_archives(pages: DataFrame, folder: str, work: WorkTables) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to gzipped archives in ``folder``.

    The content is ``html`` in UTF-8, nothing for null. Of equal contents of 100 bytes or more, the one with
    the smallest ``page_id`` is stored and the others revisit it. Rows that repeat that id are stored too, and
    so are rows without an id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.where((F.octet_length("payload") >= SMALLEST_REVISIT) & F.col("page_id").isNotNull())
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first != last")
    # Joined from a written table, so that Spark can split the rows of a content that fills many pages.
    rows = rows.join(work.save(firsts.select("digest", "first"), "first-pages"), "digest", "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [record_bytes(*row.values()) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in made], pa.binary())], names=["record"])

    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    made = rows.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(records, "record binary")
    # A plain cast keeps the bytes as they are.
    made.select(F.col("record").cast("string")).write.option("lineSep", _SEPARATOR).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``: ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest`` and, if asked for, ``payload`` (null for revisits).

    Each archive is read from start to end. A record cut short or changed since it was written fails the job
    instead of passing for a page. An archive is one row on its way, so it may have 2 GB at most.
    """
    columns = ["page_id long", "url string", "record_type string", "refers_to long", "payload_bytes long", "payload_digest string", "payload binary"]
    schema = columns if with_payload else columns[:-1]
    names = [c.split()[0] for c in schema]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = [read_record(r)[: len(schema)] for r in members(archive.as_buffer())]
                arrays = [pa.array([r[i] for r in rows], types[c.split()[1]]) for i, c in enumerate(schema)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content").mapInArrow(read, ", ".join(schema))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list every page's record."""
    work = WorkTables(spark, "warc")
    write_archives(read_columns(spark, folder, "pages", ["page_id", "url", "html"]), f"{work.path}/archives", work)
    return read_archives(spark, f"{work.path}/archives", with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
