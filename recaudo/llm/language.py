"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled text.
An unknown text is parsed against it from left to right into phrases, each the
longest match that the automaton has. The better a language knows the text, the
longer the matches: the language that needs fewest phrases per letter wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.llm.batches import map_batches, whole_text

#: Labelled rows per language that training reads at most, and characters it keeps of each and in all.
SAMPLE_ROWS = 100
ROW_CHARACTERS = 1_000
CHARACTERS = 50_000
#: Distinct symbols: 0 for whatever lies between words, the last for all rare letters.
SYMBOLS = 48
#: Texts are parsed in stretches of so many characters, all stretches of a batch side by side.
STRETCH = 512
UNKNOWN = "und"


def suffix_automaton(symbols: list[int], size: int) -> np.ndarray:
    """Transitions, a row per state, of the smallest automaton that accepts every
    substring; -1 where no substring goes on that way. State 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            after = steps[at][symbol]
            if length[after] == length[at] + 1:
                link[new] = after
            else:
                copy = len(steps)
                steps.append(dict(steps[after]))
                length.append(length[at] + 1)
                link.append(link[after])
                link[after] = link[new] = copy
                while at >= 0 and steps[at].get(symbol) == after:
                    steps[at][symbol] = copy
                    at = link[at]
        last = new
    table = np.full((len(steps), size), -1, np.int32)
    for state, step in enumerate(steps):
        table[state, list(step)] = list(step.values())
    return table


def characters_of(text: str) -> np.ndarray:
    """The code points of a text in lower case."""
    return np.frombuffer(text.lower().encode("utf-32-le"), "<u4")


def coded_text(text: str, symbol_of: np.ndarray) -> np.ndarray:
    """A text as symbols, with one 0 for each run of characters that aren't letters."""
    codes = symbol_of[characters_of(text)]
    return codes[(codes != 0) | np.append(True, codes[:-1] != 0)[:len(codes)]]


@dataclass
class LanguageModel:
    """Automata of all languages in one table.

    An entry is the next state; where the match ends there, it is the state after
    starting anew with that symbol, less 2**31, which marks a new phrase.
    """

    languages: list[str]
    starts: np.ndarray
    steps: np.ndarray
    symbol_of: np.ndarray

    def phrases(self, texts: list[str]) -> np.ndarray:
        """How many phrases each text needs in each language, a row per text."""
        coded = [coded_text(text, self.symbol_of) for text in texts]
        sizes = np.array([len(codes) for codes in coded])
        cuts = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), cuts)
        lanes = np.zeros((cuts.sum(), STRETCH), np.uint8)
        length = np.full(len(owner), STRETCH)
        at = 0
        for codes, count in zip(coded, cuts, strict=True):
            if count:
                lanes[at:at + count].reshape(-1)[:len(codes)] = codes
                at += count
                length[at - 1] = len(codes) - STRETCH * (count - 1)
        order = np.argsort(-length, kind="stable")
        lanes, owner = np.ascontiguousarray(lanes[order].T), owner[order]
        alive = np.searchsorted(-length[order], -np.arange(STRETCH), "left")
        found = np.ones((len(self.languages), len(owner)), np.int64)
        for number, start in enumerate(self.starts):
            state = np.full(len(owner), start, np.int64)
            for place, count in enumerate(alive):
                if not count:
                    break
                step = self.steps[state[:count] * SYMBOLS + lanes[place, :count]]
                found[number, :count] += step < 0
                state[:count] = step & 0x7FFF_FFFF
        return np.stack([np.bincount(owner, row, len(texts)) for row in found], axis=1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how much fewer phrases it needs than the next
        best, from 0 to 1. Texts without a letter are of unknown language."""
        letters = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        if not self.languages or not len(texts):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        needed = self.phrases(texts)
        ranked = np.sort(needed, axis=1)
        second = ranked[:, 1] if ranked.shape[1] > 1 else 2 * ranked[:, 0]
        score = np.where(letters, 1 - ranked[:, 0] / np.maximum(second, 1), 0.0)
        best = needed.argmin(axis=1)
        return [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, letters, strict=True)], score


def train(samples: dict[str, str]) -> LanguageModel:
    """Build the automata from a text per language."""
    languages = sorted(samples)
    # Symbols go to the letters that take the largest share of any one language.
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    shares = np.zeros(0x110000)
    for text in samples.values():
        shares = np.maximum(shares, np.bincount(characters_of(text), minlength=0x110000) / max(len(text), 1))
    symbol_of = np.where(letters, SYMBOLS - 1, 0).astype(np.uint8)
    common = np.argsort(-shares * letters, kind="stable")[:SYMBOLS - 2]
    symbol_of[common] = np.where(letters[common], np.arange(1, len(common) + 1), 0)
    tables, starts, states = [], [], 0
    for name in languages:
        table = suffix_automaton(coded_text(samples[name], symbol_of).tolist(), SYMBOLS).astype(np.int64)
        anew = np.maximum(table[0], 0) + states - 2**31
        tables.append(np.where(table < 0, anew, table + states).astype(np.int32).ravel())
        starts.append(states)
        states += len(table)
    return LanguageModel(languages, np.array(starts), np.concatenate(tables or [np.empty(0, np.int32)]), symbol_of)


def held_out(doc_id: Column) -> Column:
    """Rows that training leaves out, a third of all, to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit(docs: DataFrame, rows: int = SAMPLE_ROWS, characters: int = CHARACTERS) -> LanguageModel:
    """Learn from at most ``rows`` labelled documents per language, chosen by a hash of their id.

    A stretch of up to ``ROW_CHARACTERS`` is taken of each, from a place that the hash
    gives. Rows without id, text or language are never used, nor those held out.
    """
    known = docs.select(F.col("doc_id").cast("long"), "lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull()
        & ~held_out(F.col("doc_id")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - ROW_CHARACTERS, F.lit(0)) + 1)
    # Bounded by the rows per language, so it is sent to the texts.
    found = (known.join(F.broadcast(chosen), ["doc_id", "lang"])
             .select("lang", "rank", F.substr("text", (start + 1).cast("int"), F.lit(ROW_CHARACTERS)).alias("text"))
             .orderBy("lang", "rank", "text").collect())
    samples: dict[str, str] = {}
    for row in found:
        samples[row.lang] = (samples.get(row.lang, "") + row.text + "\n")[:characters]
    return train(samples)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``, from its text alone.

    A null text, or one without a letter, gets the language ``und`` and score 0. On a
    tie the language that sorts first wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch):
        languages, scores = shared.value.predict(batch["text"].to_pylist())
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    return map_batches(docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")), work,
                       "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that name theirs."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return identify_languages(docs, fit(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
