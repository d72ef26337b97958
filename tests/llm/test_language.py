"""Language identification: phrase counts against plain search, and held-out accuracy."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recaudo.llm import language


def plain_phrases(text, known):
    """Longest matches from left to right, found by substring search."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in known:
            end += 1
        count, at = count + 1, end
    return count


@settings(deadline=None, max_examples=30)
@given(st.text("abc", min_size=1, max_size=60), st.text("abc", min_size=1, max_size=200))
def test_phrases_equal_plain_search(known, text):
    model = language.train({"one": known + "abc"})
    assert model.phrases([text]).tolist() == [[plain_phrases(text, known + "abc")]]


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = language.identify_languages(docs, language.fit(docs))
    rows = found.join(docs.where(language.held_out(F.col("doc_id"))), "doc_id").where(
        "lang is not null and length(text) > 100")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_odd_texts_and_tables(table, prose):
    model = language.fit(table([(i, prose(i, 50)) for i in range(30)]))
    rows = language.identify_languages(table([(1, None), (2, ""), (3, "12 !?"), (None, "é"), (5, prose(5, 30_000))]), model)
    assert {r.doc_id: r.lang_pred for r in rows.collect()} == {1: "und", 2: "und", 3: "und", None: "en", 5: "en"}
    assert all(0 <= r.score <= 1 for r in rows.collect())
    nothing = language.fit(table([]))
    assert {r.lang_pred for r in language.identify_languages(table([(1, "text")]), nothing).collect()} == {"und"}
    assert language.identify_languages(table([]), model).count() == 0
