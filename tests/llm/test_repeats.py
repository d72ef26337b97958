"""Removal of repeated passages against a search over all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recaudo.llm import repeats


def plain_removal(texts, length):
    """Kept bytes, bytes removed and removed runs of each text."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone, strict=True) if not g), sum(gone), runs))
    return out


@pytest.fixture
def texts(prose):
    rng = random.Random(2)
    shared = [prose(f"shared{i}", 120) for i in range(4)]
    made = [None, "", "é" * 199, "é" * 200, "ab" * 900, "x" * 400, "y" * 401, prose("long", 9_000)]
    for i in range(40):
        parts = [prose((i, j), rng.randint(5, 80)) for j in range(3)]
        passage = rng.choice(shared)
        start = rng.randrange(200)
        parts.insert(rng.randrange(4), passage[start:start + rng.randint(380, 460)])
        made.append("".join(parts))
    made += [made[12], made[12], made[13] + "!", shared[0] + shared[0], "é" + shared[1]]
    return made


def test_removed_bytes_equal_those_of_all_windows(table, texts):
    rows = repeats.remove_repeats(table(enumerate(texts))).collect()
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows}
    want = plain_removal(texts, 400)
    assert got == dict(enumerate(want))
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len((t or "").encode()) for i, t in enumerate(texts)}
    assert sum(removed > 0 for _, removed, _ in want) > 20


def test_crowded_anchors_give_the_same_spans(table, texts):
    """Anchors that more stretches share than a task compares have all windows counted."""
    docs = table(enumerate(texts))

    def covered(limit):
        spans = repeats.repeated_spans(docs, 400, limit).select(
            "text_id", F.explode(F.sequence(F.col("start"), F.col("end") - 1)).alias("at"))
        return {(bytes(r.text_id), r.at) for r in spans.distinct().collect()}

    assert covered(1) == covered(50_000) != set()


def test_rows_without_id_and_empty_table(table, prose):
    text = prose(1, 100)
    rows = repeats.remove_repeats(table([(None, text), (None, text), (3, prose(3, 100))])).collect()
    assert sorted((r.doc_id or 0, hashlib.md5(r.kept).hexdigest() == hashlib.md5(b"").hexdigest()) for r in rows) == [
        (0, True), (0, True), (3, False)]
    assert repeats.remove_repeats(table([])).count() == 0


def test_texts_are_shuffled_once(spark, table, texts):
    """Texts are most of the data, and both finding spans and cutting them out join on them."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    limit = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        kept = repeats.remove_repeats(table(enumerate(texts)))
        assert kept.count() == len(texts)
        kept.collect()
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, limit)
    assert "ReusedExchange [doc_id" in plan
