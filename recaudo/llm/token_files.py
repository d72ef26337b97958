"""Token ids of a corpus in compact binary files.

A file holds the documents of one task in order. Its ids are cut into blocks of
``BLOCK`` ids. A block stores its smallest id, the width in bits that holds a chosen
share of the differences to it, the low bits of all differences packed at that
width, and a list of exceptions: place and high bits of each wider difference. An
index after the blocks says where each of them starts, so that a reader can fetch
any range of ids without the rest.

Layout, all little-endian: blocks; block starts (uint64); document lengths
(uint64); document ids (int64, rows without an id first); then ``FOOTER``: the
numbers of ids, blocks, documents and documents without an id, and ``MAGIC``.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.llm.batches import cut, whole_text
from recaudo.llm.tokens import encoder, tokenizer_file
from recaudo.session import run_folder

MAGIC = b"TOKFOR01"
FOOTER = struct.Struct("<4Q8s")
BLOCK_HEAD = struct.Struct("<IHBx")
BLOCK = 1024
#: Share of a block's ids, in percent, that its packed width holds.
PACKED_SHARE = 90
END_ID = 2
#: Ids that a reader decodes at a time.
READ_IDS = 1 << 21

FILES = "part int, path string, n_docs long, n_ids long, n_bytes long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def pack_block(ids: np.ndarray, share: int = PACKED_SHARE) -> bytes:
    """One block of up to ``BLOCK`` unsigned 32-bit ids."""
    least = ids.min()
    over = (ids - least).astype("<u4")
    width = int(np.partition(over, k := (len(over) * share - 1) // 100)[k]).bit_length()
    bits = np.unpackbits(over.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    packed = np.packbits(bits[:, :width], bitorder="little")
    high = over >> np.uint32(width) if width < 32 else np.zeros_like(over)
    places = np.flatnonzero(high)
    return (BLOCK_HEAD.pack(int(least), len(places), width) + packed.tobytes()
            + places.astype("<u2").tobytes() + high[places].astype("<u4").tobytes())


def unpack_block(data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids of a block that starts ``data``."""
    least, exceptions, width = BLOCK_HEAD.unpack_from(data)
    size = (count * width + 7) // 8
    packed = np.frombuffer(data, np.uint8, size, BLOCK_HEAD.size)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    over = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)
    at = BLOCK_HEAD.size + size
    places = np.frombuffer(data, "<u2", exceptions, at)
    high = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    over[places] |= high << np.uint32(width) if exceptions else high
    return over + np.uint32(least)


class FileWriter:
    """Writes documents one after another; memory holds one block and the index."""

    def __init__(self, sink):
        self.sink, self.left = sink, np.empty(0, np.uint32)
        self.starts: list[int] = []
        self.lengths: list[int] = []
        self.keys: list[int | None] = []
        self.at = 0

    def _put(self, data: bytes) -> None:
        self.sink.write(data)
        self.at += len(data)

    def _put_blocks(self, ids: np.ndarray, end: int) -> None:
        for start in range(0, end, BLOCK):
            self.starts.append(self.at)
            self._put(pack_block(ids[start:start + BLOCK]))

    def add(self, keys: list[int | None], documents: list[np.ndarray]) -> None:
        ids = np.concatenate([self.left, *documents])
        whole = len(ids) - len(ids) % BLOCK
        self._put_blocks(ids, whole)
        self.left = ids[whole:]
        self.keys += keys
        self.lengths += map(len, documents)

    def close(self) -> tuple[int, int, int]:
        """End the file; returns its documents, ids and bytes."""
        self._put_blocks(self.left, len(self.left))
        missing = sum(key is None for key in self.keys)
        for values, kind in ((self.starts, "<u8"), (self.lengths, "<u8"),
                             ([key or 0 for key in self.keys], "<i8")):
            self._put(np.array(values, kind).tobytes())
        total = sum(self.lengths)
        self._put(FOOTER.pack(total, len(self.starts), len(self.keys), missing, MAGIC))
        return len(self.keys), total, self.at


class FileReader:
    """Reads a token file through an open random-access source."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - FOOTER.size)
        self.n_ids, blocks, docs, missing, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        index = size - FOOTER.size - 8 * (blocks + 2 * docs)
        source.seek(index)
        starts, self.lengths, keys = np.split(
            np.frombuffer(source.read(8 * (blocks + 2 * docs)), "<i8"), [blocks, blocks + docs])
        self.starts = np.append(starts, index)
        self.keys = [None] * missing + keys[missing:].tolist()

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, reading only the blocks that hold them."""
        if start >= end:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        base = self.starts[first]
        self.source.seek(int(base))
        data = self.source.read(int(self.starts[last + 1] - base))
        blocks = [unpack_block(data[self.starts[b] - base:self.starts[b + 1] - base],
                               min(BLOCK, self.n_ids - b * BLOCK)) for b in range(first, last + 1)]
        return np.concatenate(blocks)[start - first * BLOCK:end - first * BLOCK]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode all documents into token files below ``folder``, in ascending ``doc_id`` order.

    Returns the list of files, kept as a table in ``folder``: number in the order
    of documents, path, documents, ids and bytes. Only files on that list count; a
    task that is lost or runs twice leaves files that nothing refers to.

    ``end_id`` ends every document. A null or empty text is that id alone. Rows
    without ``doc_id`` come first; rows that share one follow each other.
    ``folder`` is a path that all executors reach and pyarrow can write to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, base = pafs.FileSystem.from_uri(folder)
        path = f"{base}/part-{part:05d}-{uuid.uuid4().hex}.tokens"
        encode = encoder(tokenizer).encode
        writer = sink = None
        for batch in (piece for whole in batches for piece in cut(whole)):
            if writer is None:
                store.create_dir(base, recursive=True)
                sink = store.open_output_stream(path)
                writer = FileWriter(sink)
            writer.add(batch["doc_id"].to_pylist(),
                       [np.append(ids, np.uint32(end_id)) for ids in encode(batch["text"].to_pylist())])
        if writer is not None:
            counts = writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [path.rpartition("/")[2]]}
                | {name: [n] for name, n in zip(("n_docs", "n_ids", "n_bytes"), counts, strict=True)})

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(run, FILES).write.parquet(f"{folder}/files")
    return spark.read.schema(FILES).parquet(f"{folder}/files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents of the listed files: id, ids of all documents before it, number
    of tokens, and the ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/{row['path']}") as source:
                    yield from documents(FileReader(source), row["before"])

    # One row per file, so this window stays small whatever the corpus holds.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts).mapInArrow(run, DOCUMENTS)


def documents(reader: FileReader, before: int) -> Iterator[pa.RecordBatch]:
    """The documents of a file, in batches of about ``READ_IDS`` ids."""
    ends = np.cumsum(reader.lengths)
    first = 0
    while first < len(ends):
        start = int(ends[first] - reader.lengths[first])
        last = max(first + 1, int(np.searchsorted(ends, start + READ_IDS, "right")))
        ids = reader.ids(start, int(ends[last - 1])).astype("<u4")
        starts = ends[first:last] - reader.lengths[first:last]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(reader.keys[first:last], pa.int64()),
            "start": pa.array(starts + before, pa.int64()),
            "n_tokens": pa.array(reader.lengths[first:last], pa.int64()),
            "ids": pa.array([ids[a - start:b - start].tobytes()
                             for a, b in zip(starts, ends[first:last], strict=True)], pa.binary())})
        first = last


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents table as token files and return each document as read back."""
    folder = run_folder(spark, "token-files")
    files = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer_file())
    return read_token_files(files, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
