"""Toxicity scores on made-up texts that hold made-up insults."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pytest

from recaudo.llm import toxicity

INSULTS = ["grobnik", "wuzzler", "flumphead", "snarkwit", "dribblox"]  # made up for the test


def text_of(prose, key, toxic, misspelt=False):
    words = prose(key, 60).split()
    rng = random.Random(key)
    if toxic:
        for _ in range(8):
            word = rng.choice(INSULTS)
            words[rng.randrange(60)] = word[:-1] + "q" if misspelt else word
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame([(i, i % 4 == 0) for i in range(800)], "doc_id long, toxic boolean").selectExpr(
        "doc_id", "cast(toxic as int) toxic", "cast(null as int) quality")


@pytest.fixture
def model(table, prose, labelled):
    return toxicity.fit(table([(i, text_of(prose, i, i % 4 == 0)) for i in range(800)]), labelled)


def test_new_texts_and_misspellings(model, prose):
    for misspelt in (False, True):
        right = [(model.score(text_of(prose, i, i % 2 == 0, misspelt)) >= 0.5) == (i % 2 == 0)
                 for i in range(5_000, 5_200)]
        assert np.mean(right) > 0.95


def test_few_toxic_labels_suffice(spark, table, prose):
    ids = [i for i in range(1_000) if crc32(str(i).encode()) % 5][:400]
    labels = {key: int(i % 10 == 0) for i, key in enumerate(ids)}
    few = toxicity.fit(table([(i, text_of(prose, i, toxic)) for i, toxic in labels.items()]),
                       spark.createDataFrame(list(labels.items()), "doc_id long, toxic int"))
    right = {toxic: np.mean([(few.score(text_of(prose, i, toxic)) >= 0.5) == toxic for i in range(5_000, 5_200)])
             for toxic in (False, True)}
    assert right[True] > 0.8 and right[False] > 0.95


def test_training_equals_explicit_vectors(prose):
    """The weights of n-grams, and what is learned, against a dense table and plain matrix products."""
    texts = [text_of(prose, i, i % 3 == 0) for i in range(30)] + ["", "one one"]
    labels = np.array([float(i % 3 == 0) for i in range(len(texts))])
    dense = np.zeros((len(texts), toxicity.BUCKETS))
    for row, text in enumerate(texts):
        words = text.lower().split()
        for word in words:
            for gram in toxicity.grams(word):
                dense[row, toxicity.bucket(gram)] += 1 / len(toxicity.grams(word))
        dense[row] *= toxicity.SCALE / (len(words) + toxicity.SMOOTHING)
        gram, weight, _ = toxicity.weighed_grams(text)
        assert np.allclose(dense[row, gram], weight) and np.isclose(dense[row].sum(), weight.sum())
    used = np.flatnonzero(dense.any(axis=0))
    dense = dense[:, used]
    doc, gram = np.nonzero(dense)
    learned = toxicity._evidence(doc, gram, dense[doc, gram], labels, len(used))

    vectors, weights, bias = np.zeros((len(used), toxicity.SIZE)), np.random.default_rng(0).normal(size=toxicity.SIZE), 0.0
    weights /= np.sqrt(toxicity.SIZE)
    balance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (labels == 0).sum())
    state = [[0.0, 0.0] for _ in range(3)]
    for epoch in range(1, toxicity.EPOCHS + 1):
        means = dense @ vectors
        error = balance * (1 / (1 + np.exp(-(means @ weights + bias))) - labels)
        slopes = [dense.T @ np.outer(error, weights) + toxicity.DECAY * vectors,
                  means.T @ error + toxicity.DECAY * weights, error.sum()]
        steps = []
        for moments, slope in zip(state, slopes, strict=True):
            moments[0] = 0.9 * moments[0] + 0.1 * slope
            moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
            steps.append(toxicity.RATE * moments[0] / (1 - 0.9 ** epoch)
                         / (np.sqrt(moments[1] / (1 - 0.99 ** epoch)) + 1e-8))
        vectors, weights, bias = vectors - steps[0], weights - steps[1], bias - steps[2]
    assert np.allclose(learned, vectors @ weights, atol=1e-4)


def test_odd_texts_get_a_score(table, model):
    rows = toxicity.score_documents(table([(1, None), (2, ""), (None, "a"), (4, "!" * 100_000)]).withColumnRenamed(
        "source", "score"), model)
    assert all(0 <= r.score < 0.5 for r in rows.collect())
    assert rows.columns == ["doc_id", "text", "lang", "score", "n_chars"]
    assert toxicity.score_documents(table([]), model).count() == 0


def test_labels_of_one_class_or_none(table, labelled, prose):
    docs = table([(i, prose(i, 20)) for i in range(50)])
    for labels, low, high in ((labelled.where("toxic = 0"), 0, 0.5), (labelled.where("toxic = 1"), 0.5, 1),
                              (labelled.where("false"), 0, 0.5)):
        assert low <= toxicity.fit(docs, labels).score("anything") <= high


def test_held_out_labels_teach_nothing(spark, table, labelled, prose):
    docs = table([(i, text_of(prose, i, i % 4 == 0)) for i in range(800)])
    turned = labelled.withColumn("toxic", toxicity.held_out(labelled.doc_id).cast("int").bitwiseXOR(labelled.toxic))
    text = text_of(prose, 9_001, True)
    assert toxicity.fit(docs, turned).margin(text) == pytest.approx(toxicity.fit(docs, labelled).margin(text))
