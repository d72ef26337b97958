"""Packing documents into training sequences of equal length and similar cost.

The cost of a piece of ``n`` tokens is estimated as ``n + n * n / balance``: the
dense layers grow with the tokens, attention with their square, and ``balance`` is
the length at which both are equal. Within a task, documents go in descending
length to the sequence of lowest cost so far that still has room for them. Where
none has, the document is cut, so that every sequence but the last is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm.batches import cut, whole_text
from recaudo.llm.tokens import encoder, tokenizer_file

CAPACITY = 1024
END_ID = 0
BALANCE = 4096

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class Packer:
    """Deals documents to sequences, batch after batch, within one task.

    The one sequence that a batch leaves part full is filled by the next batch.
    """

    def __init__(self, capacity: int, balance: float, first_sequence: int):
        self.capacity, self.balance = capacity, balance
        self.next_sequence = first_sequence
        self.open: tuple[int, int, float] | None = None  # sequence, tokens used, cost

    def cost(self, tokens: int) -> float:
        return tokens + tokens * tokens / self.balance

    def pack(self, lengths: list[int]) -> list[tuple[int, int, int, int, int]]:
        """Pieces (document, start, length, sequence, offset) of documents of these lengths."""
        pieces, rest = [], []
        for doc, length in enumerate(lengths):
            whole = length - length % self.capacity
            for start in range(0, whole, self.capacity):
                pieces.append((doc, start, self.capacity, self.next_sequence, 0))
                self.next_sequence += 1
            if length > whole:
                rest.append((length - whole, doc, whole))
        if not rest:
            return pieces
        total = sum(length for length, _, _ in rest)
        ids, used, costs = self._sequences(total)
        # The last sequence takes what is left when all others are full.
        ends = np.full(len(ids), self.capacity)
        ends[-1] -= ends.sum() - used.sum() - total
        for length, doc, start in sorted(rest, key=lambda x: (-x[0], x[1])):
            while length:
                room = ends - used
                fits = room >= length
                at = int(np.where(fits if fits.any() else room > 0, costs, np.inf).argmin())
                taken = min(length, int(room[at]))
                pieces.append((doc, start, taken, int(ids[at]), int(used[at])))
                used[at] += taken
                costs[at] += self.cost(taken)
                start, length = start + taken, length - taken
        self.open = (int(ids[-1]), int(used[-1]), float(costs[-1])) if used[-1] < self.capacity else None
        return pieces

    def _sequences(self, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, tokens used and costs of the sequences that take so many tokens more."""
        ids, used, costs = ([x] for x in self.open) if self.open else ([], [], [])
        new = max(0, -(-(tokens + sum(used)) // self.capacity) - len(ids))
        ids += range(self.next_sequence, self.next_sequence + new)
        self.next_sequence += new
        return np.array(ids), np.array(used + [0] * new), np.array(costs + [0.0] * new)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   end_id: int = END_ID, balance: float = BALANCE) -> DataFrame:
    """Encode each document, add ``end_id`` and deal its tokens to sequences.

    Returns a row per piece: the document, where the piece starts in it, its
    length, its ids as little-endian 32-bit integers, the document's tokens, the
    sequence and the piece's place there. Each token lies in one piece; a
    sequence's pieces follow each other from 0 without gaps. Each task leaves one
    sequence part full at most, so padding doesn't grow with the documents of a task.

    A null or empty text is its end token alone. Rows with a repeated or null
    ``doc_id`` are packed as documents of their own. Other columns are ignored.
    No row crosses tasks, so nothing is shuffled and no key can be hot.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, balance, TaskContext.get().partitionId() << 32)
        encode = encoder(tokenizer).encode
        for batch in (part for whole in batches for part in cut(whole)):
            ids = [np.append(x, np.uint32(end_id)).astype("<u4")
                   for x in encode(batch["text"].to_pylist())]
            keys = batch["doc_id"].to_pylist()
            pieces = packer.pack([len(x) for x in ids])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([keys[doc] for doc, *_ in pieces], pa.int64()),
                "start": pa.array([p[1] for p in pieces], pa.int64()),
                "length": pa.array([p[2] for p in pieces], pa.int64()),
                "ids": pa.array([ids[d][s:s + n].tobytes() for d, s, n, *_ in pieces], pa.binary()),
                "doc_tokens": pa.array([len(ids[p[0]]) for p in pieces], pa.int64()),
                "sequence_id": pa.array([p[3] for p in pieces], pa.int64()),
                "offset": pa.array([p[4] for p in pieces], pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of at most 1,024 tokens for the whole documents table."""
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
