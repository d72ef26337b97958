"""Toxicity scores from subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, a document's
vector the mean over its words, and two class weights turn that into a probability.
Vectors and weights are trained together. A misspelt word that no labelled text
holds still shares most n-grams, and so most of its vector, with the right spelling.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.llm.batches import whole_text
from recaudo.session import run_folder

WORD = re.compile(r"\w+")
GRAMS = (4, 5, 6)
BUCKETS = 1 << 17
SIZE = 4
#: Labelled rows that training reads at most, of each class.
SAMPLE = 4_000
#: Share of the sample kept back to calibrate scores.
KEPT_BACK = 0.25
#: Added to a text's number of words, so that few words are weak evidence.
SMOOTHING = 20
#: Scale of a document's mean vector.
SCALE = 50.0
#: An n-gram gets a vector if the words that hold it are in so many texts, words counted apart.
LEAST_SEEN = 10
#: They must also mark a class: the toxic texts among these must be so many standard deviations
#: off what chance would give. Otherwise, few labels would teach mostly words that mean nothing.
LEAST_MARKED = 4.0
EPOCHS = 100
RATE = 0.02
DECAY = 4e-4
#: Words whose evidence one Python worker remembers.
REMEMBERED = 400_000


def grams(word: str) -> list[str]:
    """A word's n-grams with its ends marked, and the word itself."""
    whole = f"<{word}>"
    return [whole, *[whole[i:i + n] for n in GRAMS for i in range(len(whole) - n + 1)]]


def bucket(gram: str) -> int:
    """An n-gram's place in the table of vectors."""
    return crc32(gram.encode()) % BUCKETS


@dataclass
class ToxicityModel:
    """Scores texts by ``evidence``, each n-gram's vector times the class weights, by bucket."""

    evidence: list[float]
    slope: float = 1.0
    bias: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def margin(self, text: str) -> float:
        """The mean evidence of a text's words, before calibration."""
        words = WORD.findall(text.lower())
        known, evidence, total = self.known, self.evidence, 0.0
        for word in words:
            value = known.get(word)
            if value is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                parts = grams(word)
                known[word] = value = sum([evidence[crc32(part.encode()) % BUCKETS] for part in parts]) / len(parts)
            total += value
        return SCALE * total / (len(words) + SMOOTHING)

    def score(self, text: str) -> float:
        """The probability that a text is toxic."""
        return float(sigmoid(self.slope * self.margin(text) + self.bias))


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@lru_cache(maxsize=50_000)
def buckets(word: str) -> np.ndarray:
    """The places of a word's n-grams."""
    return np.array([bucket(gram) for gram in grams(word)], np.int32)


def weighed_grams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets that a text's n-grams fall in, the weight of each in the text's mean
    vector, and how many of its distinct words hold it."""
    words = Counter(WORD.findall(text.lower()))
    if not words:
        return np.empty(0, np.int32), np.empty(0), np.empty(0)
    parts = [buckets(word) for word in words]
    sizes = np.array([len(part) for part in parts])
    gram, times = np.concatenate(parts), np.fromiter(words.values(), float, len(words))
    used, place = np.unique(gram, return_inverse=True)
    weight = np.bincount(place, np.repeat(times / sizes, sizes)) * SCALE / (times.sum() + SMOOTHING)
    return used, weight, np.bincount(place).astype(float)


def marking_grams(sample: DataFrame) -> np.ndarray:
    """Buckets whose n-grams are common enough in the sample's texts and mark a class."""
    def count(batches):
        spread, toxic, words = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(2)
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                gram, _, held = weighed_grams(text)
                spread[gram] += held
                toxic[gram] += held * label
                words += held.sum(), held.sum() * label
        seen = np.flatnonzero(spread)
        yield pa.RecordBatch.from_pydict({"gram": np.append(seen, BUCKETS), "spread": np.append(spread[seen], words[0]),
                                          "toxic": np.append(toxic[seen], words[1])})

    # A row per bucket, and one for all of them together.
    rows = (sample.mapInArrow(count, "gram long, spread double, toxic double")
            .groupBy("gram").agg(F.sum("spread").alias("spread"), F.sum("toxic").alias("toxic")).toArrow())
    gram, spread, toxic = (rows[name].to_numpy() for name in ("gram", "spread", "toxic"))
    total = gram == BUCKETS
    share = toxic[total].sum() / max(spread[total].sum(), 1)
    chance = np.sqrt(spread * max(share * (1 - share), 1e-9))
    return np.sort(gram[~total & (spread >= LEAST_SEEN) & (np.abs(toxic - spread * share) >= LEAST_MARKED * chance)])


def train(sample: DataFrame, toxic_share: float) -> ToxicityModel:
    """Fit vectors and weights to a table of ``text``, ``toxic`` and ``back``, which marks rows
    kept back for calibration; ``toxic_share`` is the share of toxic texts to expect,
    which calibration weighs the classes by.

    Texts stay on the executors, which are asked for the weights of the n-grams that mark a
    class. With labels of one class only, or none, every text gets the share as its score.
    """
    share = min(max(toxic_share, 1e-3), 1 - 1e-3)
    fitted = sample.where("not back")
    if fitted.select("toxic").distinct().count() < 2:
        return ToxicityModel([0.0] * BUCKETS, 1.0, float(np.log(share / (1 - share))))
    used = marking_grams(fitted)

    def weights(batches):
        for batch in batches:
            grams_of = [weighed_grams(text)[:2] for text in batch["text"].to_pylist()]
            held = [np.isin(gram, used) for gram, _ in grams_of]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(used, gram[kept]) for (gram, _), kept in zip(grams_of, held, strict=True)),
                 pa.array(weight[kept] for (_, weight), kept in zip(grams_of, held, strict=True)), batch["toxic"]],
                ["gram", "weight", "toxic"])

    rows = fitted.select("doc_id", "text", "toxic").mapInArrow(
        weights, "gram array<long>, weight array<double>, toxic int").toArrow()
    sizes = pc.list_value_length(rows["gram"]).to_numpy()
    evidence = np.zeros(BUCKETS, np.float32)
    evidence[used] = _evidence(np.repeat(np.arange(len(sizes)), sizes), pc.list_flatten(rows["gram"]).to_numpy(),
                               pc.list_flatten(rows["weight"]).to_numpy(), rows["toxic"].to_numpy().astype(float), len(used))
    model = ToxicityModel(evidence.tolist())
    back = _with_value(sample.where("back"), "margin", model, ToxicityModel.margin).select("margin", "toxic").toArrow()
    model.slope, model.bias = _calibrate(back["margin"].to_numpy(), back["toxic"].to_numpy().astype(float), share)
    return model


def _evidence(doc: np.ndarray, gram: np.ndarray, weight: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Train n-gram vectors and class weights by Adam over all texts at once.

    Both layers are linear, so products with the weights pass through them as one
    number per n-gram instead of a vector.
    """
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    weights = np.random.default_rng(0).normal(size=SIZE) / np.sqrt(SIZE)
    values = [np.zeros((size, SIZE)), weights, np.zeros(1)]  # vectors, class weights, bias
    means, squares = [[np.zeros_like(v) for v in values] for _ in range(2)]
    for epoch in range(1, EPOCHS + 1):
        vectors, weights, bias = values
        margin = np.bincount(doc, (vectors @ weights)[gram] * weight, len(labels))
        error = balance * (sigmoid(margin + bias) - labels)
        gram_error = np.bincount(gram, error[doc] * weight, size)
        slopes = [np.outer(gram_error, weights) + DECAY * vectors,
                  gram_error @ vectors + DECAY * weights, error.sum(keepdims=True)]
        for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value -= RATE * mean / (1 - 0.9 ** epoch) / (np.sqrt(square / (1 - 0.99 ** epoch)) + 1e-8)
    return values[0] @ values[1]


def _calibrate(margins: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and bias that put an even chance where fewest held-back rows fall on the
    wrong side. A few wrong labels far from there hardly move it."""
    order = np.argsort(margins)
    margins, labels = margins[order], labels[order]
    ones, zeros = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    missed = np.append(0, np.cumsum(labels)) * share / ones
    flagged = (1 - labels).sum() - np.append(0, np.cumsum(1 - labels))
    wrong = missed + flagged * (1 - share) / zeros
    edges = np.concatenate([margins[:1] - 1, (margins[1:] + margins[:-1]) / 2, margins[-1:] + 1])
    middle = float(np.median(edges[wrong <= wrong.min() * 1.05]))
    slope = 2 / max(float(margins.std()), 1e-6)
    return slope, -slope * middle


def held_out(doc_id: Column) -> Column:
    """Rows that training leaves out, a fifth of all, to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Train on at most ``sample`` toxic and ``sample`` clean rows, chosen by a hash of their id.

    Rows without an id or a label, and those that are held out, are never used. Of texts
    that share an id, one is.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).distinct()
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
              for kind in (0, 1)]
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    # Bounded by the sample, so it is sent to the texts.
    few = F.broadcast(chosen[0].union(chosen[1]).withColumn("back", rank % round(1 / KEPT_BACK) == 0))
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'toxicity')}/sample"
    (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).join(few, "doc_id")
     .groupBy("doc_id", "toxic", "back").agg(F.min("text").alias("text"))
     .repartition(spark.sparkContext.defaultParallelism, "doc_id").write.parquet(path))
    share = known.agg(F.avg("toxic")).first()[0]
    return train(spark.read.parquet(path), share or 0.0)


def _with_value(docs: DataFrame, name: str, model: ToxicityModel, value: Callable) -> DataFrame:
    """Add what ``value`` of the model says of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts):
        return texts.map(lambda text: value(shared.value, text))

    return docs.withColumn(name, of(whole_text()))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability of toxicity, to each row of ``docs``.

    Null and empty texts hold no evidence and get the score of an average clean text.
    An existing column of that name is replaced.
    """
    return _with_value(docs, "score", model, ToxicityModel.score)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
