"""Finding benchmark passages in training documents, even with words changed.

A spaced seed hashes the words at fixed places of a window and ignores those in
between, so a changed word at an ignored place does no harm. Short items have seeds
made for their length, one of which every allowed change leaves whole. Seeds of benchmark and
documents are joined by equality. Around each hit the words of both are then laid
side by side, and a passage counts if enough of a stretch of them agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm.batches import whole_text
from recaudo.session import run_folder

#: Places that a seed takes of each window of words, for items of ``STRETCH`` words or
#: more. This one has a hit in every stretch of 13 words in which any two differ.
MASKS = ((0, 1, 3, 6, 7),)
#: Words in a stretch, or fewer where the benchmark item is shorter, and the share that must agree.
STRETCH = 13
SIMILARITY = 0.8
#: A short item counts as evidence if its words would meet by chance in fewer documents than this.
CHANCE = 0.01
#: Most distinct seeds of a benchmark that are sent to all tasks; beyond, both sides are shuffled.
SENT_SEEDS = 500_000


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def short_masks(size: int) -> list[tuple[int, ...]]:
    """Masks for items of ``size`` words, one of which has a hit whatever words are changed
    within ``SIMILARITY``.

    The item is cut into two blocks more than words may change, so two blocks stay
    whole; each mask takes the words of two. A single word is one block.
    """
    changes = size - ceil(SIMILARITY * size)
    count = min(changes + 2, size)
    blocks = [range(size * i // count, size * (i + 1) // count) for i in range(count)]
    chosen = [[*a, *b] for a, b in combinations(blocks, 2)] or [[*blocks[0]]]
    return sorted({tuple(place - places[0] for place in places) for places in chosen})


def _seeds(table: DataFrame, masks: Sequence[Sequence[int]]) -> DataFrame:
    """A row per seed of ``words``: its hash and the place of its window."""
    hashed = table.withColumn("words", F.transform("words", lambda word: F.xxhash64(word)))
    rest = [name for name in table.columns if name != "words"]

    def of_mask(mask: Sequence[int]) -> Column:
        windows = F.slice(F.sequence(F.lit(0), F.size("words")), 1, F.greatest(F.size("words") - mask[-1], F.lit(0)))
        name = F.lit(",".join(map(str, mask)))
        return F.transform(windows, lambda i: F.struct(i.alias("place"), F.xxhash64(
            name, *[F.get("words", i + place) for place in mask]).alias("seed")))

    return hashed.select(*rest, F.inline(F.concat(*map(of_mask, masks))))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, masks: Sequence[Sequence[int]] = MASKS) -> DataFrame:
    """Documents that hold a passage of a benchmark item, a row per document and item.

    Columns: ``doc_id``, ``item_id`` and ``matched_words``, the most words that agree
    when the item is laid over the document. Null and empty texts match nothing; an
    item of one word matches wherever that word stands. ``masks`` are those for items
    of ``STRETCH`` words or more. Of rows with the same ``doc_id`` each is searched, and
    the best counts; a null ``doc_id`` is treated as one more id. Other columns are
    ignored.
    """
    texts = docs.select("doc_id", words(whole_text()).alias("words"))
    items = benchmark.select("item_id", words(whole_text()).alias("item_words")).distinct()
    # Only lengths that the benchmark has cost seeds of the documents.
    size = F.least(F.size("item_words"), F.lit(STRETCH))
    sizes = sorted(row[0] for row in items.select(size).distinct().collect() if row[0])
    by_size = {own: short_masks(own) if own < STRETCH else masks for own in sizes} or {STRETCH: masks}
    known = reduce(DataFrame.union, [
        _seeds(items.where(size == own).select("item_id", F.col("item_words").alias("words")), chosen)
        for own, chosen in by_size.items()]).select("seed", "item_id", F.col("place").alias("item_place")).distinct()
    if known.count() <= SENT_SEEDS:
        known = F.broadcast(known)
    every = sorted({tuple(mask) for chosen in by_size.values() for mask in chosen})
    # Hits are stored, so that Spark knows their size and sends few of them to the texts.
    path = f"{run_folder(docs.sparkSession, 'decontaminate')}/hits"
    (_seeds(texts, every).join(known, "seed")
     .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct().write.parquet(path))
    hits = docs.sparkSession.read.parquet(path)
    # A hit says how far the item is shifted; lay its words over the document's there.
    laid = (texts.withColumnRenamed("doc_id", "own_id").join(hits, F.col("own_id").eqNullSafe(F.col("doc_id")))
            .join(items, "item_id"))
    agree = F.transform("item_words", lambda word, i: F.coalesce(
        F.when(i + F.col("shift") >= 0, F.get("words", i + F.col("shift"))) == word, F.lit(False)).cast("int"))
    laid = laid.select("doc_id", "item_id", agree.alias("agree"))
    size = F.least(F.lit(STRETCH), F.size("agree"))
    passage = F.exists(F.sequence(F.lit(1), F.size("agree") - size + 1), lambda start: F.aggregate(
        F.slice("agree", start, size), F.lit(0), lambda total, one: total + one) >= SIMILARITY * size)
    return (laid.where(passage)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.aggregate("agree", F.lit(0), lambda total, one: total + one)).alias("matched_words")))


def beyond_chance(found: DataFrame, docs: DataFrame, benchmark: DataFrame, chance: float = CHANCE) -> DataFrame:
    """Those rows of ``found`` (``item_id``) that tell of a leak, and not of common words.

    Items of ``STRETCH`` words or more always do. A shorter one does if its words, as
    often as each is found in ``docs``, would meet in fewer than ``chance`` documents. So a
    single word never does, nor do a few common ones; some rare words together do.
    """
    items = benchmark.select("item_id", words(whole_text()).alias("own")).where(F.size("own") < STRETCH)
    short = items.join(found.select("item_id").distinct(), "item_id", "left_semi").select(
        "item_id", F.explode(F.array_distinct("own")).alias("word"))
    if short.isEmpty():
        return found
    held = docs.select(F.explode(F.array_distinct(words(whole_text()))).alias("word"))
    counts = held.join(short.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    total = docs.count()
    expected = F.log(F.lit(float(total))) + F.sum(F.log(F.coalesce("n", F.lit(1)) / total))
    common = short.join(counts, "word", "left").groupBy("item_id").agg(expected.alias("log")).where(
        F.col("log") >= F.log(F.lit(chance))).select("item_id")
    return found.join(common, "item_id", "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    return benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"),
                              spark.read.parquet(f"{root}/benchmark.parquet"))
