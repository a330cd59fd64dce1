"""WARC archives of web pages: a writer that stores equal payloads once, and a splittable reader.

Every record is a gzip member of its own. The reader cuts archives into byte ranges. A task looks for
the gzip magic number in its range, takes a place as a record only if a WARC header unpacks there,
and reads each record that starts in its range to the end, also beyond the range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.llm.storage import create_file, open_file
from ballotmap.session import materialize

MAGIC = b"\x1f\x8b\x08"
#: An archive file is closed after so many bytes.
FILE_BYTES = 1 << 30
READ_BYTES = 1 << 20
MOST_TASKS = 100_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload string"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    found = re.search(r"-?\d+", name or "")
    return int(found[0]) if found else None


def _record(page_id: int | None, url: str, html: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One packed record. ``first`` is the page that this one repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    body = http if first is not None else http + html
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}"]
    if url := "".join(url.split()):
        lines.append(f"WARC-Target-URI: {url}")
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if first is not None:
        lines += [f"WARC-Refers-To: {_name(first)}", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, html, maybe url) below ``folder``.

    Returns the manifest (path, bytes, records), a row for each file. Of pages with equal payloads of
    at least ``least_bytes`` bytes, the one with the smallest page_id holds the payload (rows that
    repeat that page_id too) and the others refer to it. A null html is an empty payload. A row
    without page_id refers to an equal page if there is one with a page_id. Files of a task that
    failed are not in the manifest. An empty table writes no file.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit("")) if "url" in pages.columns else F.lit("")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html"))
    firsts = rows.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, ["digest", "size"], "left").select("page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path, out, size, records = TaskContext.get().partitionId(), "", None, 0, 0
        done = lambda: pa.record_batch({"path": [path], "bytes": [size], "records": [records]})
        for batch in batches:
            for page_id, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path, size, records = f"{folder}/{part:06d}-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = create_file(path)
                packed = _record(page_id, url, html.encode(), base64.b32encode(bytes.fromhex(digest)).decode(), first, date)
                out.write(packed)
                size, records = size + len(packed), records + 1
                if size >= FILE_BYTES:
                    out.close()
                    yield done()
                    out = None
        if out is not None:
            out.close()
            yield done()

    return materialize(rows.mapInArrow(write, "path string, bytes long, records long"), "manifest")


def _member(file, data: bytes, at: int) -> tuple[bytes, bytes, int] | None:
    """Unpack the gzip member at ``at``, of which ``data`` is the start.

    Returns its content, the bytes read beyond it and the place where it ends, or None if this is no
    WARC record.
    """
    unpacker = zlib.decompressobj(wbits=31)
    try:
        content = [unpacker.decompress(data[:512])]
        if content[0] and not content[0].startswith(b"WARC/"):
            return None
        content.append(unpacker.decompress(data[512:]))
        file.seek(end := at + len(data))
        while not unpacker.eof:
            if not (more := file.read(READ_BYTES)):
                return None
            end += len(more)
            content.append(unpacker.decompress(more))
    except zlib.error:
        return None
    whole, rest = b"".join(content), unpacker.unused_data
    return (whole, rest, end - len(rest)) if whole.startswith(b"WARC/") else None


def _records(path: str, start: int, stop: int) -> Iterator[bytes]:
    """Every record of the archive that starts from ``start`` to before ``stop``."""
    with open_file(path) as file:
        at, data = start, b""
        while at < stop:
            if len(data) < len(MAGIC):
                file.seek(at)
                if len(data := file.read(READ_BYTES)) < len(MAGIC):
                    return
            found = data.find(MAGIC)
            if found < 0:
                skip = len(data) - len(MAGIC) + 1
                at, data = at + skip, b""
                continue
            at, data = at + found, data[found:]
            if at >= stop:
                return
            if member := _member(file, data, at):
                content, data, at = member
                yield content
            else:
                at, data = at + 1, data[1:]


def _parsed(content: bytes, with_payload: bool) -> tuple:
    head, _, body = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = body[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\ncontent-length: *(\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (
        _number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], _number(fields.get("WARC-Refers-To")),
        fields.get("WARC-Target-URI"), payload.decode() if response and with_payload else None,
    )


def read_archives(manifest: DataFrame, range_bytes: int = 1 << 25, with_payload: bool = True) -> DataFrame:
    """Read all records of the archives in ``manifest`` (path, bytes, ...), in ranges of ``range_bytes``.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload). Size and
    digest are those of the full payload; a revisit has no payload of its own. A damaged payload
    stops the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in _RECORD.split(", "))])
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held = []
                for content in _records(path, start, start + range_bytes):
                    held.append(_parsed(content, with_payload))
                    if len(held) == 64:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
                        held = []
                if held:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    ranges = manifest.where("bytes > 0").select("path", F.explode(F.expr(f"sequence(0L, bytes - 1, {range_bytes}L)")).alias("start"))
    # One task for each range: adaptive execution would put these few small rows into a single one.
    return ranges.repartition(min(max(ranges.count(), 1), MOST_TASKS)).mapInArrow(read, _RECORD)
