"""Web archives (WARC, one gzip member per record): a deduplicating writer and a splittable reader.

A gzip file can't be entered at any byte, but every record of an archive is a gzip member of its
own.  Each task takes a byte range, looks for the magic bytes of a member, and accepts a place only
if a WARC header can be decoded there.  It owns the records that start in its range and reads past
the end of it to finish the last one.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.stored import new_folder, stored

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
RANGE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, revisit: bool) -> bytes:
    """One record; a revisit keeps the HTTP header, with the payload's length, and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        **({"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": PROFILE} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress(head.encode() + block + b"\r\n\r\n") + gzip.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)``; returns (path, length) of the files.

    Of equal payloads of at least ``least_bytes``, the one with the smallest page_id is stored and
    the others refer to it.  A null html counts as empty.  Rows that repeat both the page_id and
    the payload of a stored page are stored again.
    """
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    again = rows.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    again = stored(again.where("n > 1").drop("n"), "repeated-payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        part, size = f"{path}.{uuid4().hex}", 0
        with store.open_output_stream(part) as out:
            for batch in batches:
                for page_id, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    size += out.write(_record(page_id, url, (html or "").encode(), first, first is not None and first != page_id))
        if size:
            store.move(part, path)  # a task that is run again replaces its file
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], ["path", "length"])
        else:
            store.delete_file(part)

    return stored(rows.join(again, "sha1", "left").select("page_id", "url", "html", "first").mapInArrow(write, "path string, length long"), "archives")


def members(source: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of the WARC records that start from ``start`` to before ``end``."""
    at, data = start, b""  # data: what has been read from at on
    source.seek(start)
    while at < end:
        found = data.find(MAGIC)
        if found < 0:
            keep = data[-2:]
            more = source.read(CHUNK)
            at += len(data) - len(keep)
            data = keep + more
            if not more:
                return
            continue
        at, data = at + found, data[found:]
        if at >= end:
            return
        content, rest = _decoded(source, data)
        if content is None:  # chance bytes inside another member
            data = rest[1:]
            at += 1
        else:
            yield at, content
            at, data = source.tell() - len(rest), rest


def _decoded(source: pa.NativeFile, data: bytes) -> tuple[bytes | None, bytes]:
    """The member at the start of data and what follows it; None and all data if there is none."""
    back, gzip, parts, feed = source.tell(), zlib.decompressobj(31), [], data
    head = b""
    try:
        while not gzip.eof:
            if not feed:
                raise zlib.error("the file ends inside a member")
            parts.append(gzip.decompress(feed))
            if len(head) < 5:
                head += parts[-1][:5]
                if not b"WARC/".startswith(head[:5]):
                    raise zlib.error("not a WARC record")
            feed = b"" if gzip.eof else source.read(CHUNK)
    except zlib.error:
        source.seek(back)
        return None, data
    return b"".join(parts), gzip.unused_data


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def read_archives(files: DataFrame, folder: str, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """A row per record of the archives ``files(path, length)``.

    ``payload_bytes`` and ``payload_digest`` are those of the whole payload, also for revisits.
    The digest of a stored payload is computed anew, and a record whose header states another one
    is an error.  Without ``payloads`` that column is null and isn't sent to Spark.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(path) as source:
                    rows, size = [], 0
                    for offset, content in members(source, start, end):
                        rows.append((path, offset, *_parsed(content, payloads)))
                        size += len(content)
                        if size > 8 << 20:
                            yield _rows(rows)
                            rows, size = [], 0
                    yield _rows(rows)

    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
    ranges = stored(ranges.select("path", "start", (F.col("start") + range_bytes).alias("end")), "archive-ranges")
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, ", ".join(f"{k} {v}" for k, v in COLUMNS.items()))


COLUMNS = {
    "path": "string", "offset": "long", "record_type": "string", "record_id": "string", "target_uri": "string",
    "refers_to": "string", "payload_bytes": "long", "payload_digest": "string", "payload": "binary",
}


def _parsed(content: bytes, payloads: bool) -> tuple:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    size = len(payload)
    if kind == "revisit":
        size, payload = int(_fields(http)["content-length"]), None
    elif digest != payload_digest(payload):
        raise ValueError(f"the payload of {fields.get('warc-record-id')} doesn't match its digest")
    return kind, fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"), size, digest, payload if payloads else None


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    columns = list(zip(*rows, strict=True)) or [[]] * len(COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, k in zip(columns, COLUMNS.values(), strict=True)], list(COLUMNS))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records as read from the archives."""
    folder = new_folder(spark, "archives")
    found = read_archives(write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder), folder, payloads=False)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, ':([0-9-]+)>', 1) as bigint)")
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "target_uri", "offset")
