"""Groups spelling variants of words: those that differ by one letter.

Two words with one edit between them keep most of their bigrams. Each word therefore
names two pivots, rare bigrams that don't overlap: one edit can't change both. Words are
indexed by their rarest bigrams, their gram prefix, and a pivot is looked up in that
index. Positions are limited: the edit lies on one side of the pivot, so the word up to it,
or from it on, must be the same in both words. What is found is then verified.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recaudo.llm.batches import map_batches, whole_text
from recaudo.session import run_folder

#: Runs of Latin letters, with the signs that lie between the accented ones.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Shortest word that is compared, in letters. With under four, a word has too few bigrams.
LEAST_LETTERS = 7
LEAST_SEEN = 2
#: A word is taken for a variant of another one that is so many times as frequent.
RATIO = 10
#: Bigrams are counted in so many buckets at most, whatever the words are written in.
BUCKETS = 1 << 16
#: One edit changes two bigrams at most, so of the three rarest one stays, and two of them don't overlap.
PREFIX = 3
PIVOTS = 2
#: If what is left of a word beside a pivot has more letters, an edit leaves its first or its last two as they are.
ENDS = 3


def document_words(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` of each run of Latin letters in the whole texts, with A-Z in
    lower case. Runs of fewer than ``least`` letters are left out, and a null text has none."""
    runs = F.filter(F.regexp_extract_all(whole_text(), F.lit(WORD), F.lit(0)), lambda run: F.length(run) >= least)
    word = F.col("run")
    # lower() also changes accented capitals, which stay as they are here.
    lowered = F.when(word.rlike(r"[À-Þ]"), F.translate(
        word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lower(word))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lowered.alias("word"))


def grams(word: str) -> list[int]:
    """The bucket of each bigram of a word."""
    return [crc32(word[place:place + 2].encode()) % BUCKETS for place in range(len(word) - 1)]


def pivots(places: list[int], costs: list[int], count: int = PIVOTS) -> list[int]:
    """The cheapest ``count`` of the bigrams at ``places`` (ascending) that don't overlap.

    Dynamic programming over places: the best choice up to a bigram either leaves it out
    or adds it to the best smaller choice among those that end before it begins.
    """
    best = [[(0, [])] for _ in range(len(places) + 1)]  # by bigrams seen, then by bigrams chosen
    for seen, (place, cost) in enumerate(zip(places, costs, strict=True), 1):
        before = max(i for i in range(seen) if i == 0 or places[i - 1] <= place - 2)
        for size in range(1, count + 1):
            ways = best[seen - 1][size:size + 1]
            if len(best[before]) >= size:
                total, chosen = best[before][size - 1]
                ways.append((total + cost, [*chosen, place]))
            if ways:
                best[seen].append(min(ways))
    return best[-1][count][1]


def _keys(frame: DataFrame, counts: np.ndarray) -> DataFrame:
    """The index: a row per word, bigram of its prefix, and part that may be the same in
    another word: all on one side of the bigram, and two letters at an end of the other side.
    ``pivot`` tells which rows are looked up, ``last`` how common the prefix gets."""
    def work(batch):
        rows = []
        for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True):
            own = grams(word)
            ranks = [(int(counts[gram]), gram) for gram in own]
            last = sorted(ranks)[PREFIX - 1]
            prefix = [place for place, rank in enumerate(ranks) if rank <= last]
            chosen = pivots(prefix, [ranks[place][0] for place in prefix])
            order = last[0] * BUCKETS + last[1]
            for place in prefix:
                for side, (same, rest) in enumerate(((word[:place + 2], word[place + 2:]), (word[place:], word[:place]))):
                    looked_up, short = place in chosen, len(rest) <= ENDS
                    # Words of a pair differ by one letter at most in length, so those near the border have both.
                    ends = [(1, rest[:2]), (2, rest[-2:])] if len(rest) >= ENDS else []
                    for which, end in [*ends, *[(0, "")] * (len(rest) <= ENDS + 1)]:
                        key = xxhash.xxh3_64_intdigest(f"{end} {same}", 3 * side + which) - 2**63
                        rows.append((word, n, key, order, looked_up and short == (which == 0)))
        names = ("word", "n", "key", "last", "pivot")
        return dict(zip(names, zip(*rows, strict=True) if rows else [[]] * len(names), strict=True))

    return map_batches(frame, work, "word string, n long, key long, last long, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``word`` (four letters at least, with their ``n``) that one
    inserted, deleted or replaced letter makes equal: ``word``, ``other`` and ``other_n``, both
    ways round, maybe more than once."""
    own = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda place: F.crc32(
        F.substr("word", place, F.lit(2)).cast("binary")) % BUCKETS)
    counts = np.zeros(BUCKETS, np.int64)
    for gram, count in words.select(F.explode(own).alias("gram")).groupBy("gram").count().collect():  # BUCKETS rows at most
        counts[gram] = count
    path = f"{run_folder(words.sparkSession, 'spelling')}/index"
    _keys(words, counts).write.parquet(path)
    index = words.sparkSession.read.parquet(path)
    a, b = index.where("pivot").alias("a"), index.alias("b")
    found = a.join(b, F.expr("""
        a.key = b.key and a.last <= b.last and a.word <> b.word
        and abs(length(a.word) - length(b.word)) <= 1 and levenshtein(a.word, b.word, 1) = 1"""))
    return found.select(F.explode(F.array(*[F.struct(
        F.col(f"{one}.word").alias("word"), F.col(f"{two}.word").alias("other"), F.col(f"{two}.n").alias("other_n"))
        for one, two in ("ab", "ba")])).alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_seen: int = LEAST_SEEN,
                      ratio: int = RATIO) -> DataFrame:
    """Name the usual form of each word, if it looks like a variant of one.

    ``words`` has a row for each time that a ``word`` occurs. Words of fewer than
    ``least_letters`` (four or more) or seen less than ``least_seen`` times are left out, and
    so are nulls. Other columns are ignored. Returns for each distinct word:

    * ``form``: of the words that differ by one letter the most frequent (of equals, the first
      in code-point order), if it is ``ratio`` times as frequent or more; else null
    * ``root``: where the forms lead, one after the other, or the word itself
    * ``n``, ``n_near``, ``form_n``: how often it occurs, how many words differ by one letter,
      and how often its form occurs
    """
    if least_letters < PREFIX + 1:
        raise ValueError(f"words need {PREFIX + 1} letters at least")
    spark = words.sparkSession
    folder = run_folder(spark, "variants")
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counted.where(F.col("n") >= least_seen).write.parquet(f"{folder}/words")
    known = spark.read.schema("word string, n long").parquet(f"{folder}/words")
    first = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    best = near_words(known).groupBy("word").agg(F.count_distinct("other").alias("n_near"), first.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")), folder)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(leads: DataFrame, folder: str) -> DataFrame:
    """Follow each word's ``root`` to the last one. Each pass doubles the steps taken, and as
    a form is more frequent than its variant, chains are short and have an end."""
    step = 0
    while True:
        onward = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        leads.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"),
        ).write.parquet(f"{folder}/roots-{step}")
        stored = leads.sparkSession.read.schema("word string, root string, moved boolean").parquet(f"{folder}/roots-{step}")
        leads = stored.select("word", "root")
        if stored.where("moved").isEmpty():
            return leads
        step += 1
