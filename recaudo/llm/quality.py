"""Quality rules: simple counts of a text, and how well public tokenizers know it.

A tokenizer's vocabulary was made from a large amount of ordinary text, so its
fertility tells ordinary from odd: junk needs more tokens per character, or falls
back to single bytes, and repetitive text has little entropy. Characters per token
are judged by a vocabulary made for many languages, as one that knows a language badly
cuts its good texts as finely as its junk. What is ordinary
differs by language, so each language has bands of its own, set from the spread of
all its documents.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm.batches import map_batches, whole_text
from recaudo.llm.tokens import PARTS, REMEMBERED, WordPool, tokenizer_file
from recaudo.session import run_folder

PIECE_BPE = "piece_bpe_32k.model"
MULTILINGUAL_BPE = "byte_bpe_multi_50k.tiktoken"

WHITE_SPACE = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Most words, in percent, that may lie in repeated three-word windows.
MOST_REPEATED = 50

#: The side on which a measure is odd, and how many quartile ranges beyond the
#: quartile its band goes there.
BANDS = {"multilingual_chars_per_token": ("low", 2.0), "byte_share": ("high", 6.0), "token_entropy": ("low", 3.0)}
#: How far a band goes beyond the quartile at least. Where most documents have no byte
#: tokens the quartile range is 0, and one rare character, three or four bytes, must not
#: decide: it is under 5 percent of the tokens of nearly all texts of ``LEAST_WORDS`` words.
LEAST_REACH = {"byte_share": 0.05}

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "chars_per_token double, byte_share double, token_entropy double, multilingual_chars_per_token double")


class Measures:
    """Counts and token measures of texts; distinct words are encoded once."""

    def __init__(self, path: str, multilingual: str):
        import sentencepiece
        import tiktoken

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        self.is_byte = np.array([self.library.is_byte(i) for i in range(size)])
        with open(multilingual, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.multilingual = tiktoken.Encoding("multilingual", pat_str=PARTS.pattern, mergeable_ranks=ranks,
                                              special_tokens={})
        self.words = WordPool(self._encode)
        self.letters = np.empty((0, 3), np.int64)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.library.encode(words, num_threads=1)
        count = self.multilingual.encode_ordinary
        letters = [(len(word), sum(map(word.count, SYMBOLS)), len(count(" " + word))) for word in words]
        self.letters = np.concatenate([self.letters, np.array(letters, np.int64)])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for one in ids for i in one), np.uint32, int(sizes.sum())), sizes

    def measure(self, texts: list[str]) -> list[tuple]:
        """The values of ``COUNTS`` for each text. Words that are new to the pool are
        added once for all texts, as each addition copies the pool."""
        if len(self.words.numbers) > REMEMBERED:
            self.words.forget()
            self.letters = self.letters[:0]
        words = [WORD.findall(text) for text in texts]
        found = self.words.number([word for own in words for word in own])
        ends = np.cumsum([0, *map(len, words)])
        return [self._measure(text, found[a:b]) for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True)]

    def _measure(self, text: str, found: np.ndarray) -> tuple:
        """Token measures are null without a word."""
        chars, symbols, tokens = self.letters[found].sum(axis=0).tolist()
        lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        counts = (len(found), chars, symbols, len(lines) - len(set(lines)), repeated_words(found))
        ids, _ = self.words.ids(found)
        if not len(ids):
            return *counts, None, None, None, None
        share = np.unique(ids, return_counts=True)[1] / len(ids)
        entropy = float(-(share * np.log2(share)).sum()) / np.log2(len(ids) + 1)
        return *counts, chars / len(ids), float(self.is_byte[ids].mean()), float(entropy), chars / tokens


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of three which occurs twice or more."""
    if len(words) < 4:
        return 0
    if words.max() >= 1 << 21:
        # Pairs are numbered first, so that a window fits 64 bits however many words a text has.
        different, words = np.unique(words, return_inverse=True)
        pairs = np.unique(words[:-2] * len(different) + words[1:-1], return_inverse=True)[1]
        windows = pairs * len(different) + words[2:]
    else:
        windows = words[:-2] | words[1:-1] << 21 | words[2:] << 42
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.append(times[which] > 1, [False, False])
    again[2:] |= again[:-2].copy() | again[1:-1].copy()
    again[1] |= again[0]
    return int(again.sum())


@lru_cache(maxsize=2)
def measures(path: str, multilingual: str | None = None) -> Measures:
    """The measures of two vocabulary files, loaded once in each Python process."""
    return Measures(path, multilingual or tokenizer_file(MULTILINGUAL_BPE))


def measure_documents(docs: DataFrame, model: str, group: Column, multilingual: str | None = None) -> DataFrame:
    """``doc_id``, ``group`` and the values of ``COUNTS`` of every row."""
    names = [part.split()[0] for part in COUNTS.split(", ")]

    def work(batch):
        rows = measures(model, multilingual).measure(batch["text"].to_pylist())
        return {"doc_id": batch["doc_id"], "group": batch["group"],
                **dict(zip(names, zip(*rows, strict=True), strict=True))}

    texts = docs.select(F.col("doc_id").cast("long"), group.cast("string").alias("group"),
                        whole_text().alias("text"))
    return map_batches(texts, work, f"doc_id long, group string, {COUNTS}")


def judge_documents(docs: DataFrame, model: str, group: Column | None = None,
                    multilingual: str | None = None) -> DataFrame:
    """Decide which documents to keep.

    ``base_failed`` marks texts of under ``LEAST_WORDS`` words or mostly of repeated
    windows. The others are kept if each token measure lies within the band of their
    ``group``, the column ``lang`` unless given; rows without a group form one. Bands
    come from all documents of a group that pass the base rules. A null text counts
    as empty and fails. Returns a row per row of ``docs``.

    ``model`` is a ``sentencepiece`` file and ``multilingual`` a file of ranks for
    ``tiktoken``, ``MULTILINGUAL_BPE`` in the tokenizer folder unless given.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'quality')}/measures"
    measured = measure_documents(docs, model, F.col("lang") if group is None else group, multilingual)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured.withColumn("base_failed", failed).write.parquet(path)
    measured = spark.read.parquet(path)
    quartiles = measured.where("not base_failed").groupBy("group").agg(*[
        F.percentile_approx(name, [0.25, 0.75], 10_000).alias(f"{name}_q") for name in BANDS])
    inside = F.lit(True)
    for name, (side, width) in BANDS.items():
        low, high = F.col(f"{name}_q")[0], F.col(f"{name}_q")[1]
        reach = F.greatest((high - low) * width, F.lit(LEAST_REACH.get(name, 0.0)))
        inside &= F.col(name) >= low - reach if side == "low" else F.col(name) <= high + reach
    rows = measured.withColumnRenamed("group", "own_group")
    judged = rows.join(quartiles, F.col("own_group").eqNullSafe(F.col("group")), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).select(
        *measured.columns, "kept")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file(PIECE_BPE))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "chars_per_token", "byte_share", "token_entropy",
                         "multilingual_chars_per_token")
