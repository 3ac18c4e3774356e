"""Token ids of a corpus in binary files, with document boundaries in Elias-Fano form.

A file holds the ids of its documents one after the other, then where each document starts and
its doc_id.  Both are rising sequences and are stored in near-minimal space: of n values below u,
each keeps its lower log2(u / n) bits, and the upper parts are a bitmap of at most 3n bits.  The
place of the i-th one in the bitmap gives the i-th value; a sample of the ones makes that lookup
fast.

Layout: ids, boundaries, doc_ids, then a footer of eight 64-bit numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retentio.llm.stored import new_folder, stored
from retentio.llm.tokens import default_tokenizer, shared_encoder

SAMPLED_ONES = 256
MAGIC = 0x31534B4F54  # "TOKS1"
READ_IDS = 1 << 20


@dataclass
class EliasFano:
    """A rising sequence of n values from 0 on."""

    n: int
    low_bits: int
    low: np.ndarray  # packed bits
    high: np.ndarray  # packed bits
    samples: np.ndarray  # place of every 256th one in high

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        most = int(values[-1]) if n else 0
        bits = max(0, (most // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"), ones[::SAMPLED_ONES].astype("<u8"))

    def select(self, i: int) -> int:
        """The i-th value, from a few bytes around the sampled one before it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLED_ONES])
        left, byte = i % SAMPLED_ONES + 1, at // 8
        chunk = np.unpackbits(self.high[byte : byte + 4 * SAMPLED_ONES // 8], bitorder="little")
        chunk[: at % 8] = 0
        while (found := int(chunk.sum())) < left:
            left -= found
            byte += len(chunk) // 8
            chunk = np.unpackbits(self.high[byte : byte + 4 * SAMPLED_ONES // 8], bitorder="little")
        one = byte * 8 + int(np.flatnonzero(chunk)[left - 1])
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")[first % 8 :][: self.low_bits]
        return (one - i) << self.low_bits | sum(int(b) << k for k, b in enumerate(bits))

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        low = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits).astype(np.uint64)
        return ((ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)) | (low << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.low_bits, len(self.low), len(self.high), len(self.samples)], "<u8")
        return b"".join(x.tobytes() for x in (head, self.low, self.high, self.samples))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, bits, low, high, samples = (int(x) for x in np.frombuffer(data, "<u8", 5))
        part = np.frombuffer(data, np.uint8, low + high, 40)
        return cls(n, bits, part[:low], part[low:], np.frombuffer(data, "<u8", samples, 40 + low + high))


class TokenFile:
    """Random access to one file."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        source.seek(source.size() - 64)
        magic, self.width, self.n_tokens, self.n_docs, cut, end, self.n_null, self.lowest = (int(x) for x in np.frombuffer(source.read(64), "<i8"))
        if magic != MAGIC:
            raise ValueError("not a token file")
        source.seek(self.n_tokens * self.width)
        self.starts = EliasFano.from_bytes(source.read(cut))
        self._doc_ids = EliasFano.from_bytes(source.read(end))

    def doc_ids(self) -> list[int | None]:
        known = self._doc_ids.values().astype(np.int64) + self.lowest
        return [None] * self.n_null + known.tolist()

    def ids(self, first: int, last: int) -> np.ndarray:
        self.source.seek(first * self.width)
        return np.frombuffer(self.source.read((last - first) * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """Ids of the i-th document of the file, its end id included."""
        return self.ids(self.starts.select(i), self.starts.select(i + 1) if i + 1 < self.n_docs else self.n_tokens)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode every document and write the ids in order of doc_id (null first); returns (path, first_token, n_tokens, n_docs).

    A null text counts as empty, and each document ends with id 0.  Rows that share a doc_id
    follow each other in order of a hash of their text.  Vocabularies of up to 65,536 ids take
    two bytes an id.  A task writes under a name of its own and renames the file when it is
    whole, so a task that is run again replaces its file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(tokenizer)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 else 4
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path = f"{root}/part-{TaskContext.get().partitionId():06d}.tokens"
        part = f"{path}.{uuid4().hex}"
        starts, doc_ids, n = [], [], 0
        with store.open_output_stream(part) as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    ids = np.frombuffer(encode(text) + b"\0\0\0\0", "<u4")
                    out.write(ids.astype(f"<u{width}").tobytes())
                    starts.append(n)
                    doc_ids.append(doc_id)
                    n += len(ids)
            known = np.array([x for x in doc_ids if x is not None], np.int64)
            lowest = int(known[0]) if len(known) else 0
            boundaries, names = EliasFano.encode(np.array(starts)).to_bytes(), EliasFano.encode((known - lowest).astype(np.uint64)).to_bytes()
            out.write(boundaries + names)
            out.write(np.array([MAGIC, width, n, len(starts), len(boundaries), len(names), len(doc_ids) - len(known), lowest], "<i8").tobytes())
        if starts:
            store.move(part, path)
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n]), pa.array([len(starts)])], ["path", "n_tokens", "n_docs"])
        else:
            store.delete_file(part)

    order = [F.col("doc_id"), F.col("text_hash")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    files = stored(rows.mapInArrow(write, "path string, n_tokens long, n_docs long"), "token-files")
    before = F.sum("n_tokens").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1))  # a row per file
    return files.select("path", F.coalesce(before, F.lit(0)).alias("first_token"), "n_tokens", "n_docs")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files alone.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is that of its ids as
    little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    starts = np.append(file.starts.values().astype(np.int64), file.n_tokens)
                    sums, i = [], 0
                    while i < file.n_docs:  # whole documents, about a million ids at a time
                        j = max(i + 1, int(np.searchsorted(starts, starts[i] + READ_IDS, "right")) - 1)
                        ids = file.ids(starts[i], starts[j]).astype("<u4").tobytes()
                        cuts = (starts[i : j + 1] - starts[i]) * 4
                        sums += [crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                        i = j
                    columns = [pa.array(file.doc_ids(), pa.int64()), pa.array(starts[:-1] + before), pa.array(np.diff(starts)), pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = stored(files.select("path", "first_token"), "token-offsets")
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies."""
    folder = new_folder(spark, "tokens")
    return read_token_files(write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, default_tokenizer()), folder)
