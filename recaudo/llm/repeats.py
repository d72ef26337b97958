"""Removing long passages that a corpus holds more than once.

All suffixes of a corpus don't fit one machine, and most start nowhere near a repeat.
Each window of ``LENGTH`` bytes is therefore tied to an anchor: of all strings of
``GRAM`` bytes in it, the one with the smallest hash. Equal windows have equal anchors,
wherever they lie, so suffixes need comparing only with those that start at the same
anchor. Windows in a row with one anchor make a stretch, and most repeated stretches
are equal as a whole. For the rest, the suffixes of an anchor are sorted, and a
stack-scan of their common prefixes yields the interval tree of their repeats.

A line that many texts hold is an anchor in all of them. But a window reaches far
beyond its anchor on one side at least, so stretches only meet if they agree on all of
that side: once by what follows the anchor, and once by what comes before it. Most
sides occur once in a corpus; their stretches are left out before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm.batches import map_batches, whole_text
from recaudo.session import run_folder

LENGTH = 400
GRAM = 64
#: Texts are scanned in parts of so many windows; the place in a part takes 24 bits of a hash.
PART = 1 << 23
#: Most different stretches of one side that a task compares; more have all their windows counted.
GROUP_LIMIT = 50_000

STRETCHES = "text_id binary, doc_id long, content long, anchor int, first int, last int, after long, before long"
SPANS = "text_id binary, start int, end int"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place of ``data`` on."""
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel()
    count = len(data) - GRAM + 1
    total = np.zeros(count, np.uint64)
    for place in range(0, GRAM, 8):
        total = (total ^ words[place:place + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def stretches(text: bytes, length: int = LENGTH) -> Iterator[tuple[int | None, ...]]:
    """Hash of the content, anchor, first and last window of each stretch.

    Two more hashes are of the anchor with what any window has on its longer side: after it
    and before it, or none where the stretch doesn't reach so far. Each stretch has one at least.
    """
    side = (length - GRAM + 1) // 2  # of the bytes beside an anchor, half or more are on one side
    for base in range(0, len(text) - length + 1, PART):
        data = np.frombuffer(text, np.uint8)[base:base + PART + length - 1]
        hashes = gram_hashes(data)
        low = np.uint64((1 << 24) - 1)
        placed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (sliding_minimum(placed, length - GRAM + 1) & low).astype(np.int64)
        firsts = np.append(0, np.flatnonzero(np.diff(anchors)) + 1)
        lasts = np.append(firsts[1:], len(anchors)) - 1
        for anchor, first, last in zip(anchors[firsts].tolist(), firsts.tolist(), lasts.tolist(), strict=True):
            content = xxhash.xxh3_64_intdigest(text[base + first:base + last + length]) - 2**63
            after = before = None
            if last + length - anchor >= GRAM + side:
                after = xxhash.xxh3_64_intdigest(text[base + anchor:base + anchor + GRAM + side], 1) - 2**63
            if anchor - first >= side:
                before = xxhash.xxh3_64_intdigest(text[base + anchor - side:base + anchor + GRAM], 2) - 2**63
            yield content, base + anchor, base + first, base + last, after, before


def shared(a: bytes, b: bytes) -> int:
    """How many first bytes two strings have in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """The interval tree over sorted suffixes, given what neighbours have in common.

    Yields common length, first and last suffix of every node, children first.
    """
    stack = [(0, 0)]
    for place, length in enumerate([*common, 0]):
        first = place
        while stack[-1][0] > length:
            depth, first = stack.pop()
            yield depth, first, place
        if stack[-1][0] < length:
            stack.append((length, first))


def maximal_repeats(texts: list[bytes], anchors: list[int], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """Repeats of ``length`` bytes or more through the anchors of different stretches.

    Yields stretch, start and end for every occurrence. Within a node of the tree,
    stretches are sorted by what lies left of the anchor: a repeat goes on to the left
    as far as another member agrees, and is maximal where they part.
    """
    right = [text[anchor:] for text, anchor in zip(texts, anchors, strict=True)]
    left = [text[:anchor][::-1] for text, anchor in zip(texts, anchors, strict=True)]
    order = sorted(range(len(texts)), key=right.__getitem__)
    rank = {member: place for place, member in enumerate(sorted(order, key=left.__getitem__))}
    common = [shared(right[a], right[b]) for a, b in zip(order, order[1:], strict=False)]
    for depth, first, last in intervals(common):
        members = sorted(order[first:last + 1], key=rank.__getitem__)
        agree = [0, *[shared(left[a], left[b]) for a, b in zip(members, members[1:], strict=False)], 0]
        for place, member in enumerate(members):
            reach = max(agree[place], agree[place + 1])
            if reach + depth >= length:
                yield member, anchors[member] - reach, anchors[member] + depth


def _group_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of the stretches that share a side; rows come sorted by side."""
    side, rows = None, []
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["side"] != side:
                found += _spans(rows, length)
                side, rows = row["side"], []
            rows.append(row)
        yield pa.RecordBatch.from_pylist(found, _SPAN_SCHEMA)
    yield pa.RecordBatch.from_pylist(list(_spans(rows, length)), _SPAN_SCHEMA)


_SPAN_SCHEMA = pa.schema([("text_id", pa.binary()), ("start", pa.int32()), ("end", pa.int32())])


def _spans(rows: list[dict], length: int) -> Iterator[dict]:
    if len(rows) > 1:
        for member, start, end in maximal_repeats([row["bytes"] for row in rows],
                                                  [row["anchor"] - row["first"] for row in rows], length):
            row = rows[member]
            yield {"text_id": row["text_id"], "start": row["first"] + start, "end": row["first"] + end}


def _texts(docs: DataFrame) -> DataFrame:
    """Whole texts with their MD5. As it can't be null, Spark filters nothing before it joins on
    it, and so shuffles the texts once for all such joins of a query."""
    text_id = F.coalesce(F.unhex(F.md5(F.col("text").cast("binary"))), F.lit("").cast("binary"))
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).withColumn("text_id", text_id)


def repeated_spans(docs: DataFrame, length: int = LENGTH, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Spans of bytes that are covered by repeated strings of ``length`` bytes.

    Returns ``text_id`` (the MD5 of a text), ``start`` and ``end``. Copies of a text share
    its spans. Spans may overlap, but together they hold every such byte and no other.
    ``length`` is at least ``GRAM``. Copies are counted before the shuffle, so neither a
    text nor a passage that much of the corpus shares meets in one task.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    texts = _texts(docs)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def scan(batch):
        rows = [(text_id, doc_id, *stretch) for text_id, doc_id, text in zip(
            batch["text_id"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
            for stretch in stretches(text.encode(), length)]
        names = [part.split()[0] for part in STRETCHES.split(", ")]
        return dict(zip(names, zip(*rows, strict=True) if rows else [[]] * len(names), strict=True))

    found = stored(map_batches(texts.where(F.octet_length("text") >= length), scan, STRETCHES), "stretches")
    sides = found.select(F.explode(F.array_compact(F.array("after", "before"))).alias("side"),
                         "content", "text_id", "doc_id", "anchor", "first", "last")
    shared_sides = stored(sides.groupBy("side").count().where("count > 1").select("side"), "shared")
    met = stored(sides.join(shared_sides, "side", "left_semi"), "met")
    contents = stored(met.groupBy("side", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("text_id", "doc_id", "anchor", "first", "last")).alias("one")), "contents")

    # Joined to the stretches as scanned, which lie with their texts, and not to those sorted by side: so
    # a passage that very many texts hold can be joined by many tasks. One side of each is enough.
    again = stored(contents.where("times > 1").select("side", "content"), "again")
    whole = found.withColumn("side", F.coalesce("after", "before")).join(again, ["side", "content"]).select(
        "text_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    # Sides with different stretches, one of which at least isn't repeated as a whole.
    mixed = contents.groupBy("side").agg(F.count("*").alias("members"), F.min("times").alias("least")).where(
        "members > 1 and least = 1").select("side", "members")
    chosen = stored(contents.join(mixed, "side").select("side", "members", "one.*"), "chosen")

    def held(rows: DataFrame) -> DataFrame:
        """The bytes of chosen stretches, each taken from one copy of its text."""
        lists = rows.groupBy("text_id").agg(F.first("doc_id").alias("one_id"), F.collect_list(
            F.struct("side", "anchor", "first", "last")).alias("parts"))
        parts = F.when(F.col("doc_id").eqNullSafe(F.col("one_id")), F.col("parts"))
        place = [F.col("first") + 1, F.col("last") - F.col("first") + length]
        return texts.join(lists, "text_id").select("text_id", "text", F.inline(parts)).select(
            "side", "text_id", "anchor", "first", F.substr(F.col("text").cast("binary"), *place).alias("bytes"))

    parts = (held(chosen.where(F.col("members") <= group_limit)).repartition("side")
             .sortWithinPartitions("side").mapInArrow(lambda batches: _group_spans(batches, length), SPANS))
    windows = held(chosen.where(F.col("members") > group_limit)).select(
        "text_id", "first", "bytes", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("at")
    ).select("text_id", (F.col("first") + F.col("at")).alias("start"),
             F.md5(F.substr("bytes", F.col("at") + 1, F.lit(length))).alias("window")).distinct()
    common = windows.groupBy("window").count().where("count > 1").select("window")
    counted = windows.join(common, "window").select("text_id", "start", (F.col("start") + length).alias("end"))
    return whole.union(parts).union(counted)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    All occurrences go, the first one too. Returns ``doc_id``, ``kept`` (the bytes left,
    in a row), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs) for each row. A null
    text counts as empty; a text shorter than ``length`` is kept. A cut may fall within
    a character, so ``kept`` is binary.
    """
    spans = repeated_spans(docs, length).groupBy("text_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batch):
        rows = [_cut(text.encode(), spans or []) for text, spans in zip(
            batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True)]
        names = ("kept", "n_bytes", "n_removed", "n_spans")
        return {"doc_id": batch["doc_id"], **dict(zip(names, zip(*rows, strict=True), strict=True))}

    return map_batches(_texts(docs).join(spans, "text_id", "left").select("doc_id", "text", "spans"), cut,
                       "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def _cut(text: bytes, spans: list[dict]) -> tuple[bytes, int, int, int]:
    kept, at, runs = [], 0, 0
    end = -1
    for start, stop in sorted((span["start"], span["end"]) for span in spans):
        if start > end:
            runs += 1
            kept.append(text[at:start])
        end = max(end, stop)
        at = end
    rest = b"".join([*kept, text[at:]])
    return rest, len(text), len(text) - len(rest), runs


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
