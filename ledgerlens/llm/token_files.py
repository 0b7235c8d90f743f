"""Token ids of documents in files from which single documents can be read.

A file is a row of independent zstandard frames. Together they hold the ids of its documents,
one after another, as little-endian unsigned 32-bit integers. Two frames that decoders skip
follow: an index of the documents, and a seek table in zstandard's public seekable format,
with the sizes and a checksum of every frame. So any zstandard tool can unpack a file whole,
while a reader starts at the end, finds the frames of the documents it wants and leaves the
others packed.

Files lie in the order of their documents' ids. Each is written by one task, under a name of
its own for each attempt; the table ``files`` beside them lists those of the attempts that
counted, so lost executors and repeated tasks leave no trace in what is read.

A null or empty text has no ids but the end id. Documents without an id come first, those that
share one are ordered by text, and repeated rows are all kept. A very long text spans frames.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlens.llm.byte_ids import encoding
from ledgerlens.llm.ranges import range_of, splitters

ID_BYTES = 4
#: Bytes of ids in a frame: what a reader unpacks at least.
FRAME_BYTES = 1 << 18
#: A file ends with the document that brings it to this many bytes of ids or documents.
FILE_BYTES, FILE_DOCUMENTS = 1 << 28, 1 << 20
#: Bytes of text that one task encodes and writes, and the most tasks; beyond them, tasks write several files.
RANGE_BYTES, MOST_RANGES = 64 << 20, 50_000
#: Bytes of ids that a task hands back at once when it reads.
BATCH_BYTES = 4 << 20
LOWEST = -(2**63)

SKIPPED = struct.Struct("<II")  # magic number, bytes that follow
INDEX_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A50, 0x184D2A5E
FOOTER = struct.Struct("<IBI")  # frames, flags, magic number
HAS_CHECKSUMS, SEEKABLE_MAGIC = 0x80, 0x8F92EAB1
FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
INDEX = pa.schema([("doc_id", pa.int64()), ("n_ids", pa.int64())])
FILES = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("name", pa.string()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("n_documents", pa.int64()), ("n_ids", pa.int64())])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenWriter:
    """Writes one file. Documents are added in the order in which they shall lie."""

    def __init__(self, out: BinaryIO) -> None:
        self.out = out
        self.packer = zstandard.ZstdCompressor(write_checksum=True)
        self.frames: list[tuple[int, int, int]] = []
        self.waiting: list[bytes] = []
        self.n_waiting = self.n_bytes = 0
        self.doc_ids: list[int | None] = []
        self.counts: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids) // ID_BYTES)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_bytes += len(ids)
        if self.n_waiting >= FRAME_BYTES:
            self._pack(self.n_waiting - self.n_waiting % FRAME_BYTES)

    def _pack(self, n_bytes: int) -> None:
        data = b"".join(self.waiting)
        for start in range(0, n_bytes, FRAME_BYTES):
            frame = data[start : min(start + FRAME_BYTES, n_bytes)]
            packed = self.packer.compress(frame)
            self.out.write(packed)
            self.frames.append((len(packed), len(frame), _checksum(frame)))
        self.waiting, self.n_waiting = [data[n_bytes:]], len(data) - n_bytes

    def close(self) -> None:
        self._pack(self.n_waiting)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, INDEX) as stream:
            stream.write_batch(pa.record_batch([pa.array(self.doc_ids, pa.int64()), pa.array(self.counts, pa.int64())], schema=INDEX))
        index = self.packer.compress(sink.getvalue())
        self.out.write(SKIPPED.pack(INDEX_MAGIC, len(index)) + index)
        self.frames.append((SKIPPED.size + len(index), 0, _checksum(b"")))
        table = np.array(self.frames, FRAME).tobytes() + FOOTER.pack(len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(SKIPPED.pack(SEEK_TABLE_MAGIC, len(table)) + table)
        self.out.close()


class TokenReader:
    """Reads single documents of one file, by their number in it."""

    def __init__(self, source: BinaryIO) -> None:
        self.source = source
        self.unpacker = zstandard.ZstdDecompressor()
        end = source.seek(0, 2)
        n_frames, _, magic = FOOTER.unpack(self._bytes(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a file of token ids, or one without its end")
        table_at = end - FOOTER.size - n_frames * FRAME.itemsize
        self.frames = np.frombuffer(self._bytes(table_at, n_frames * FRAME.itemsize), FRAME)
        self.packed_at = np.r_[0, np.cumsum(self.frames["packed"], dtype=np.int64)]
        self.bytes_at = np.r_[0, np.cumsum(self.frames["size"], dtype=np.int64)]
        index = self._bytes(self.packed_at[-2] + SKIPPED.size, int(self.frames["packed"][-1]) - SKIPPED.size)
        self.index = pa.ipc.open_stream(self.unpacker.decompress(index)).read_all()
        self.starts = np.r_[0, np.cumsum(self.index["n_ids"].to_numpy())]
        self.held = -1, b""

    def _bytes(self, at: int, size: int) -> bytes:
        self.source.seek(int(at))
        return self.source.read(size)

    def _frame(self, number: int) -> bytes:
        if self.held[0] != number:
            data = self.unpacker.decompress(self._bytes(self.packed_at[number], int(self.frames["packed"][number])))
            if _checksum(data) != self.frames["checksum"][number]:
                raise ValueError(f"frame {number} doesn't match its checksum")
            self.held = number, data
        return self.held[1]

    def ids(self, number: int) -> bytes:
        """The ids of a document, unpacking only the frames that hold them."""
        start, end = (int(at) * ID_BYTES for at in self.starts[number : number + 2])
        first, last = np.searchsorted(self.bytes_at, [start, end - 1], side="right") - 1
        parts = []
        for frame in range(first, last + 1):
            at = int(self.bytes_at[frame])
            parts.append(self._frame(frame)[max(start - at, 0) : end - at])
        return b"".join(parts)


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, to files under ``path``, which must not exist.

    ``tokenizer`` is a byte-level tokenizer file, read by the driver. Tasks write through
    pyarrow's file systems, so ``path`` is a shared mount or one of the stores they know.
    """
    definition, end = Path(tokenizer).read_text(), np.array([end_id], "<u4").tobytes()

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(definition)
        files, folder = FileSystem.from_uri(path)
        part, writer, listed = TaskContext.get().partitionId(), None, []

        def finish() -> None:
            writer.close()
            listed.append(dict(zip(FILES.names, (part, len(listed), name, writer.doc_ids[0], writer.doc_ids[-1], len(writer.counts), sum(writer.counts)), strict=True)))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if writer is None:
                    name = f"{part:06}-{len(listed):04}-{uuid.uuid4().hex}.zst"
                    files.create_dir(f"{folder}/data", recursive=True)
                    writer = TokenWriter(files.open_output_stream(f"{folder}/data/{name}", compression=None))
                ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all")
                writer.add(doc_id, ids.astype("<u4").tobytes() + end)
                if writer.n_bytes >= FILE_BYTES or len(writer.counts) >= FILE_DOCUMENTS:
                    finish()
                    writer = None
        if writer is not None:
            finish()
        yield pa.RecordBatch.from_pylist(listed, FILES)

    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("key"))
    size = F.octet_length(F.coalesce("text", F.lit(""))) + ID_BYTES
    total = rows.agg(F.sum(size)).first()[0] or 0
    points = splitters(rows.select("key", size.alias("size")), "key", F.col("size"), total, min(MOST_RANGES, -(-total // RANGE_BYTES) or 1))
    ranged = rows.repartitionById(len(points) + 1, range_of(F.col("key"), points)).sortWithinPartitions("key", "text")
    ranged.select("doc_id", "text").mapInArrow(save, from_arrow_schema(FILES)).write.parquet(f"{path}/files")


def _files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path``, each with its ``place`` in their order and the number of ids before it."""
    files = spark.read.schema(from_arrow_schema(FILES)).parquet(f"{path}/files")
    order = Window.orderBy("part", "number")
    before = F.sum("n_ids").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return files.select("*", (F.row_number().over(order) - 1).alias("place"), F.coalesce(before, F.lit(0)).alias("start"))


def read(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of the documents under ``path``.

    With ``wanted``, a table with a ``doc_id``, only these documents are read and unpacked.
    """
    files = _files(spark, path)
    count = files.count()
    if wanted is None:
        files = files.withColumn("wanted", F.lit(None).cast("array<bigint>"))
    else:
        # Two numbers for each file, which holds up to a quarter of a gigabyte.
        ends = files.orderBy("place").select(*(F.coalesce(c, F.lit(LOWEST)).alias(c) for c in ("first_id", "last_id"))).toPandas()
        firsts, lasts = ends["first_id"].to_numpy(), ends["last_id"].to_numpy()

        @F.pandas_udf("array<int>")
        def holding(ids: pd.Series) -> pd.Series:
            return pd.Series([np.arange(*ends) for ends in zip(np.searchsorted(lasts, ids, side="left"), np.searchsorted(firsts, ids, side="right"), strict=True)], dtype=object)

        asked = wanted.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id is not null").distinct()
        asked = asked.select("doc_id", F.explode(holding("doc_id")).alias("place")).groupBy("place").agg(F.collect_list("doc_id").alias("wanted"))
        files = files.join(asked, "place")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(path)
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_file(f"{folder}/data/{file['name']}") as source:
                    yield from _batches(TokenReader(source), file["start"], file["wanted"])

    return files.select("name", "start", "wanted", "place").repartitionById(max(1, count), "place").mapInArrow(load, "doc_id long, start long, ids binary")


def _batches(reader: TokenReader, start: int, wanted: Iterable[int] | None) -> Iterator[pa.RecordBatch]:
    doc_ids = reader.index["doc_id"]
    numbers = np.arange(len(doc_ids))
    if wanted is not None:
        numbers = numbers[np.isin(doc_ids.fill_null(LOWEST).to_numpy(), list(wanted)) & doc_ids.is_valid().to_numpy()]
    sizes = np.cumsum(np.diff(reader.starts)[numbers]) * ID_BYTES // BATCH_BYTES
    for some in np.split(numbers, np.flatnonzero(np.diff(sizes)) + 1) if len(numbers) else ():
        ids = pa.array([reader.ids(number) for number in some], pa.binary())
        yield pa.record_batch([doc_ids.take(pa.array(some)).combine_chunks(), pa.array(reader.starts[some] + start), ids], names=["doc_id", "start", "ids"])
