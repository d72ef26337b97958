"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. To find all pairs that differ in few bits, fingerprints
are cut into segments, so few that in every such pair some segment differs in one
bit at most. Each segment is indexed once per bit with that bit deleted; a pair
then shares a deletion variant, is found by equality, and is verified in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm.batches import map_batches, whole_text
from recaudo.plans.components import components
from recaudo.session import run_folder

SHINGLE = 4
DISTANCE = 4
BITS = 64
#: Most fingerprints that one task compares with each other; larger groups are cut up.
GROUP_LIMIT = 40_000
#: Groups up to this size are compared all at once in a batch.
SMALL_GROUP = 24


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text: a bit is set where over half of its shingles' hashes
    have it. Words are parted by ASCII white space, A-Z are lowered, and repeated
    shingles count each time. A text without words has fingerprint zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last, strict=False)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed long, of every row."""
    def work(batch):
        prints = np.array([fingerprint(text, shingle) for text in batch["text"].to_pylist()], np.uint64)
        return {"doc_id": batch["doc_id"], "print": prints.view(np.int64)}

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return map_batches(texts, work, "doc_id long, print long")


def segments(distance: int) -> list[tuple[int, int]]:
    """First and end bit of each segment: the fewest of which one differs in at most
    one bit when ``distance`` bits differ in all."""
    count = distance // 2 + 1
    return [(BITS * i // count, BITS * (i + 1) // count) for i in range(count)]


def _segment(bits: Column, start: int, end: int) -> Column:
    mask = ((1 << (end - start)) - 1) & 0x7FFF_FFFF_FFFF_FFFF if end - start < 64 else -1
    return F.shiftrightunsigned(bits, start).bitwiseAND(F.lit(mask).cast("long"))


def _variants(start: int, value: Column, size: int) -> list[Column]:
    """A segment's deletion variants: which bit is deleted, and what is left."""
    return [F.struct(F.lit(start + bit).alias("bit"),
                     value.bitwiseAND(F.lit(~(1 << bit)).cast("long")).alias("rest"))
            for bit in range(size)]


def links(prints: DataFrame, distance: int = DISTANCE, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints that differ in at most ``distance`` bits.

    ``prints`` holds each fingerprint once. Not every pair is returned, but enough
    of them to connect all that are connected. A variant shared by more than
    ``group_limit`` fingerprints is cut into blocks, and each pair of blocks is
    compared in a group of its own.
    """
    cuts = segments(distance)
    values = [_segment(F.col("print"), *cut) for cut in cuts]
    # Each row becomes many: dealt out by an explicit count, few rows don't end in a task or two.
    dealt = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "print")
    index = dealt.select("print", F.explode(F.array(*[
        variant for (start, end), value in zip(cuts, values, strict=True)
        for variant in _variants(start, value, end - start)])).alias("v")).select("print", "v.*")
    # A variant joins two segment values, so common values bound how common it can be.
    common = (prints.select(F.explode(F.array(*[
        F.struct(F.lit(start).alias("start"), value.alias("value"))
        for (start, _), value in zip(cuts, values, strict=True)])).alias("s"))
        .groupBy("s.start", "s.value").count().where(F.col("count") > group_limit // 2))
    blocks = None
    for start, end in cuts:
        part = (common.where(F.col("start") == start)
                .select("count", F.explode(F.array(*_variants(start, F.col("value"), end - start))).alias("v"))
                .select("count", "v.*"))
        blocks = part if blocks is None else blocks.union(part)
    blocks = blocks.groupBy("bit", "rest").agg(
        F.ceil((F.sum("count") + group_limit // 2) * 2 / group_limit).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)))
    groups = (index.join(blocks, ["bit", "rest"], "left")
              .select("print", "bit", "rest", F.explode(cells).alias("cell"))
              .select("print", F.xxhash64("bit", "rest", "cell").alias("group")))
    return (groups.repartition("group").sortWithinPartitions("group")
            .mapInArrow(lambda batches: _link(batches, distance), "a long, b long"))


def _link(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each group; the rows come sorted by group."""
    group, prints = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        group = np.concatenate([group, batch["group"].to_numpy()])
        prints = np.concatenate([prints, batch["print"].to_numpy()])
        if len(group):
            last = int(np.searchsorted(group, group[-1]))  # this group may go on
            yield _linked(group[:last], prints[:last], distance)
            group, prints = group[last:], prints[last:]
    yield _linked(group, prints, distance)


def _linked(group: np.ndarray, prints: np.ndarray, distance: int) -> pa.RecordBatch:
    prints = prints.view(np.uint64)
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
    sizes = np.diff(np.append(starts, len(group)))
    found = [np.empty((0, 2), np.uint64)]
    rows = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes))
    for step in range(1, SMALL_GROUP):
        rows = rows[rows + step < len(group)]
        rows = rows[group[rows] == group[rows + step]]
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        found.append(np.stack([prints[near], prints[near + step]], axis=1))
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        found.append(spanning_links(prints[start:start + size], distance))
    pairs = np.unique(np.concatenate(found), axis=0).view(np.int64)
    return pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})


def spanning_links(prints: np.ndarray, distance: int) -> np.ndarray:
    """Links that connect whatever is connected in a group, one less than each part has members."""
    left = prints
    found = [np.empty((0, 2), np.uint64)]
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            new, left = left[near], left[~near]
            found.append(np.stack([np.full_like(new, one), new], axis=1))
            reached += list(new)
    return np.concatenate(found)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable. Equal fingerprints are folded
    before they are indexed, so copies cost nothing more. Null and empty texts have
    fingerprint zero and are linked like others. A row without ``doc_id`` links, but
    names no group; a group of such rows alone has a null ``component_id``. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'simhash')}/prints"
    fingerprints(docs, shingle).write.parquet(path)
    prints = spark.read.schema("doc_id long, print long").parquet(path)
    single = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(links(single.select("print"), distance))
    named = single.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    groups = named.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = named.join(groups, "root").select("print", "component_id")
    return prints.join(classes, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
