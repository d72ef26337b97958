"""Spelling variants against comparing every word with every other one. All words are made up."""

from __future__ import annotations

import itertools
import random

import pytest

from recaudo.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes two different words equal."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_pivots_are_the_cheapest_that_do_not_overlap():
    rng = random.Random(1)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randint(3, 8)))
        costs = [rng.randrange(20) for _ in places]
        cost = dict(zip(places, costs, strict=True))
        for count in (1, 2):
            got = spelling.pivots(places, costs, count)
            ways = [way for way in itertools.combinations(places, count) if all(b - a > 1 for a, b in itertools.pairwise(way))]
            assert tuple(got) in ways
            assert sum(cost[p] for p in got) == min(sum(cost[p] for p in way) for way in ways)


def test_all_near_words_are_found(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 7))) for _ in range(900)} | {"aaaa", "aaaaa", "aaaaaa", "b" * 5_000, "b" * 5_001}
    frame = spark.createDataFrame([(word, 1) for word in words], "word string, n long")
    got = {(r.word, r.other) for r in spelling.near_words(frame).collect()}
    want = {(a, b) for a in words for b in words if one_edit(a, b)}
    assert got == want and len(want) > 1_000


def test_forms_and_roots(spark):
    seen = {"recieve": 2, "receive": 20, "receives": 200, "deceive": 20, "another": 3, "anothers": 30, "xnother": 30, "short": 90,
            "unseens": 1, None: 5}
    rows = [(word, i) for word, n in seen.items() for i in range(n)]
    words = spark.createDataFrame(rows, "word string, n long").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == {
        "recieve": (None, "recieve", 2, 0, None), "receive": ("receives", "receives", 20, 2, 200),
        "receives": (None, "receives", 200, 1, None), "deceive": (None, "deceive", 20, 1, None),
        "another": ("anothers", "anothers", 3, 2, 30), "anothers": (None, "anothers", 30, 1, None),
        "xnother": (None, "xnother", 30, 1, None)}
    chain = spark.createDataFrame([(word,) for word, n in {"abcdefg": 1, "abcdefgh": 3, "abcdefghi": 9, "abcdefghij": 27, "abcdefghijk": 81}.items()
                                   for _ in range(n)], "word string")
    roots = {r.root for r in spelling.spelling_variants(chain, least_seen=1, ratio=3).collect()}
    assert roots == {"abcdefghijk"}


def test_words_of_documents_and_odd_tables(spark, table):
    docs = table([(1, "Éclair-ABCDEFÉ mañana's\n123 straßen"), (2, None), (3, ""), (None, "x" * 100_000 + " ÀÉÎÕÜßö")])
    got = sorted((r.doc_id or 0, r.word) for r in spelling.document_words(docs, 6).collect())
    assert got == [(0, "x" * 100_000), (0, "ÀÉÎÕÜßö"), (1, "abcdefÉ"), (1, "mañana"), (1, "straßen"), (1, "Éclair")]
    assert spelling.spelling_variants(spelling.document_words(table([]))).count() == 0
    with pytest.raises(ValueError, match="letters"):
        spelling.spelling_variants(docs, least_letters=3)
