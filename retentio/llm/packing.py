"""Token sequences of a fixed length, packed from documents with little padding.

Bounded-space online packing: every partition keeps a fixed number of open windows.  A document
fills whole windows first; its rest goes to the open window that it fills best.  When it fits
none, the fullest window is closed.  What is still open at the end of the partitions is merged in
groups of partitions.  A task thus never holds more than its open windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.stored import stored
from retentio.llm.tokens import default_tokenizer, shared_encoder

OPEN_WINDOWS = 64
#: Partitions whose open windows are merged by one task.
MERGED_PARTITIONS = 32
END_OF_TEXT = b"\0\0\0\0"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Windows:
    """Open windows of one partition; items are lists of pieces that stay together."""

    def __init__(self, size: int, n_open: int):
        self.size, self.n_open = size, n_open
        self.open: list[tuple[int, list]] = []  # tokens so far, pieces

    def place(self, length: int, pieces: list) -> list | None:
        """Put an item into the window where the least room stays; returns the pieces of a window that closes."""
        fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + length <= self.size]
        closed = None
        if fits:
            used, i = max(fits)
            self.open[i] = (used + length, self.open[i][1] + pieces)
            if used + length == self.size:
                closed = self.open.pop(i)[1]
        elif length == self.size:
            closed = pieces
        else:
            if len(self.open) == self.n_open:
                closed = self.open.pop(max(range(self.n_open), key=lambda i: self.open[i][0]))[1]
            self.open.append((length, pieces))
        return closed


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024) -> DataFrame:
    """A row per piece of a document: ``length`` tokens from ``start`` lie at ``offset`` of sequence ``sequence_id``.

    Each document is encoded whole and ends with id 0; a null text counts as empty.  Rows with a
    null or repeated doc_id are packed like any other.  ``tokenizer`` is the tokenizer's JSON.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, windows = shared_encoder(tokenizer), Windows(size, OPEN_WINDOWS)
        partition, closed = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(text) + END_OF_TEXT
                n = len(ids) // 4
                for start in range(0, n, size):
                    part = ids[4 * start : 4 * (start + size)]
                    done = windows.place(len(part) // 4, [(doc_id, start, len(part) // 4, crc32(part), n)])
                    if done:
                        rows += _laid_out(done, partition << 32 | closed, -1)
                        closed += 1
            yield _batch(rows)
        rows = []
        for _, pieces in windows.open:
            rows += _laid_out(pieces, partition << 32 | closed, partition // MERGED_PARTITIONS)
            closed += 1
        yield _batch(rows)

    def merge(table: pa.Table) -> pa.Table:
        whole: dict[int, list] = {}
        for row in sorted(table.to_pylist(), key=lambda r: (r["sequence_id"], r["offset"])):
            whole.setdefault(row["sequence_id"], []).append(tuple(row.values())[:5])
        items = sorted(((sum(p[2] for p in pieces), sequence, pieces) for sequence, pieces in whole.items()), reverse=True)
        windows, rows = Windows(size, len(items)), []
        for n, _, pieces in items:
            rows.append(windows.place(n, pieces))
        found = [r for r in rows if r] + [pieces for _, pieces in windows.open]
        return pa.Table.from_batches([_batch([r for pieces, name in zip(found, sorted(whole), strict=False) for r in _laid_out(pieces, name, -1)])])

    packed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES + ", rest int"), "pieces")
    merged = packed.where("rest >= 0").groupBy("rest").applyInArrow(merge, PIECES + ", rest int")
    return packed.where("rest < 0").union(merged).drop("rest")


def _laid_out(pieces: list, sequence: int, rest: int) -> list:
    rows, offset = [], 0
    for piece in pieces:
        rows.append((*piece, sequence, offset, rest))
        offset += piece[2]
    return rows


def _batch(rows: list) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "rest"]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rest" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
