"""Web archives (WARC files, one gzip member per record), written and read by many tasks.

An archive can be read from the middle. The reader cuts files into byte ranges. A task looks in
its range for the bytes that a gzip member starts with, and takes a place for a record only if
what follows inflates to the header of one. From there it reads record after record. A record
belongs to the range that it starts in, wherever it ends, so every record is read exactly once.

Tasks open files through pyarrow, so the folder may be on any file system that pyarrow knows by
its URI and that all executors reach.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.operators.common import broadcast_if_small

MAGIC = b"\x1f\x8b\x08"  # gzip with deflate
GZIP = 31  # zlib's number for a gzip member with the largest window
END = b"\r\n\r\n"
STEP = 16 * 1024  # bytes inflated at a time
BLOCK = 1024 * 1024  # bytes read at a time
ID = "urn:record:"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

FILES = pa.schema([("path", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())])
RECORDS = pa.schema(
    [("path", pa.string()), ("offset", pa.int64())]
    + [(c, pa.string()) for c in ("record_type", "record_id", "refers_to", "target_uri", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write it. Five hex digits make four of these."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, payload) with ``payload_digest`` and ``refers_to``: of pages with
    equal payloads, that with the largest id is kept, and the others refer to it.

    The kept one has a NULL there, and so have rows that repeat its id, and pages of a payload
    that comes without any id. A NULL payload is an empty one.
    """
    payload = F.coalesce("payload", F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), sha1_base32(payload).alias("payload_digest"))
    repeated = (
        pages.groupBy("payload_digest")
        .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    other = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    return (
        pages.join(broadcast_if_small(stored(repeated, "repeated_payloads")), "payload_digest", "left")
        .withColumn("refers_to", other)
        .drop("kept")
    )


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it. Hadoop's spellings of URIs are allowed."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = f"file://{uri[5:]}"
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _member(kind: str, fields: dict[str, str | None], content: bytes) -> bytes:
    """One record as a gzip member."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", *lines, f"Content-Length: {len(content)}"])
    packer = zlib.compressobj(wbits=GZIP)
    return b"".join((packer.compress(head.encode() + END), packer.compress(content), packer.compress(END), packer.flush()))


def _page(page: dict, date: str) -> bytes:
    revisit = page["refers_to"] is not None

    def named(value) -> str:
        return f"<{ID}{'' if value is None else quote(str(value))}>"

    fields = {
        "WARC-Record-ID": named(page["page_id"]),
        "WARC-Date": date,
        # White space and control characters would break the header.
        "WARC-Target-URI": None if page["url"] is None else re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "WARC-Refers-To": named(page["refers_to"]) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    payload = page["payload"]
    return _member("revisit" if revisit else "response", fields, HTTP % len(payload) + (b"" if revisit else payload))


def write_archives(
    pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z", file_bytes: int = 1 << 30
) -> DataFrame:
    """Write a record for each row of ``pages`` (see ``mark_revisits``), a ``response`` with its
    payload or a ``revisit`` that refers to one, and return the files: path, bytes and records.

    Every task writes its own files, and starts a new one after ``file_bytes``. Only the files
    returned count; one that a lost task began may lie beside them.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        task, files, out = TaskContext.get(), [], None
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None or out.tell() >= file_bytes:
                    if out is not None:
                        files[-1]["bytes"] = out.tell()
                        out.close()
                    name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{len(files)}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    files.append({"path": f"{folder}/{name}", "records": 0})
                out.write(_page(batch.slice(i, 1).to_pylist()[0], date))
                files[-1]["records"] += 1
        if out is not None:
            files[-1]["bytes"] = out.tell()
            out.close()
        yield pa.RecordBatch.from_pylist(files, FILES)

    return stored(mark_revisits(pages).mapInArrow(write, "path string, bytes long, records long"), "archives")


class _Archive:
    """An archive file, of which one block is kept in memory."""

    def __init__(self, path: str):
        system, inner = file_system(path)
        self.file = system.open_input_file(inner)
        self.start, self.block = 0, b""

    def read(self, place: int, size: int) -> bytes:
        """Up to ``size`` bytes from ``place`` on."""
        if not self.start <= place <= place + size <= self.start + len(self.block):
            self.start, self.block = place, self.file.read_at(max(size, BLOCK), place)
        return self.block[place - self.start : place - self.start + size]

    def record(self, place: int) -> tuple[bytes, int] | None:
        """The record that starts at ``place`` and where it ends, if there is a whole one."""
        unpacker, parts, size = zlib.decompressobj(GZIP), [], 0
        try:
            while not unpacker.eof:
                packed = self.read(place, STEP)
                if not packed:
                    return None
                parts.append(unpacker.decompress(packed))
                place += len(packed) - len(unpacker.unused_data)
                size += len(parts[-1])
                if size >= 5 and not (parts[0] + parts[-1] if len(parts[0]) < 5 else parts[0]).startswith(b"WARC/"):
                    return None
        except zlib.error:
            return None
        return b"".join(parts), place

    def records(self, start: int, end: int) -> Iterator[tuple[int, bytes]]:
        """The records that start from ``start`` on and before ``end``."""
        while start < end:
            found = self.record(start) if self.read(start, len(MAGIC)) == MAGIC else None
            if found:
                yield start, found[0]
                start = found[1]
                continue
            start += 1
            while start < end:
                near = self.read(start, STEP).find(MAGIC)
                if near >= 0:
                    start += near
                    break
                start += STEP - len(MAGIC) + 1


def parsed(record: bytes) -> dict:
    """The fields of a record that ``read_archives`` returns."""
    head, _, content = record.partition(END)
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    content = content[: int(fields.get("content-length", 0))]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, content = content.partition(END)
        told = [line for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
        size = int(told[0].partition(b":")[2]) if told else None
    revisit = fields.get("warc-type") == "revisit"

    def name(field: str) -> str | None:
        return unquote(fields.get(field, "").strip("<>").removeprefix(ID)) or None

    return {
        "record_type": fields.get("warc-type"),
        "record_id": name("warc-record-id"),
        "refers_to": name("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": size if revisit else len(content),
        "payload": None if revisit else content,
    }


def read_archives(files: DataFrame, *, split_bytes: int = 64 << 20, batch_bytes: int = 8 << 20) -> DataFrame:
    """All records of archives, given by ``path`` and ``bytes``, in tasks of ``split_bytes`` each.

    Returns path, offset (of the record in the file), record_type, record_id, refers_to,
    target_uri, payload_digest (as the record tells it), payload_bytes and payload. A revisit has
    no payload and tells the size of the one it refers to. Damaged stretches are passed over up
    to the next whole record. A task must hold one record whole.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            archive, held, size = _Archive(part["path"]), [], 0
            for offset, record in archive.records(part["start"], min(part["start"] + split_bytes, part["bytes"])):
                held.append({"path": part["path"], "offset": offset, **parsed(record)})
                size += len(record) + 500
                if size > batch_bytes:
                    yield pa.RecordBatch.from_pylist(held, RECORDS)
                    held, size = [], 0
            archive.file.close()
            yield pa.RecordBatch.from_pylist(held, RECORDS)

    ranges = files.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start")
    )
    schema = (
        "path string, offset long, record_type string, record_id string, refers_to string, target_uri string, "
        "payload_digest string, payload_bytes long, payload binary"
    )
    return ranges.repartition(max(ranges.count(), 1)).mapInArrow(read, schema)
