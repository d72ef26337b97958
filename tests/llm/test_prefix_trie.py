"""The conversation trie against a plain count of all beginnings. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from recaudo.llm.prefix_trie import prefix_nodes

TURNS = "conv_id long, turn long, role string, text string, n_convs string"


def plain_nodes(talks):
    """Nodes of conversations given as lists of (role, text) by id."""
    members = defaultdict(list)
    for key in sorted(talks):
        for depth in range(len(talks[key]) + 1):
            members[tuple(talks[key][:depth])].append(key)
    out = Counter()
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        inner = {other[:-1] for other in members if other}
        ends = ",".join(str(key) for key in own if len(talks[key]) == len(node))
        out[own[0], len(node), members[node[:-1]][0] if node else None, len(own),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in inner for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


def rows_of(talks):
    return [(key, place, role, text, "clash") for key, turns in talks.items() for place, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("container", [1, 3, 1_000])
def test_every_container_size_gives_the_plain_nodes(spark, container):
    rng = random.Random(5)
    said = [("user", "é hello"), ("assistant", "yes"), ("user", ""), ("user", "yes")]
    talks = {key * 1_500: [said[min(rng.randrange(6), 3)] for _ in range(rng.randrange(7))] for key in range(-5, 60)}
    talks |= {key: said[:2] for key in range(30)} | {200_000: said * 40}
    ids = spark.createDataFrame([(key,) for key in talks] * 2, "conv_id long")
    turns = spark.createDataFrame(rows_of(talks), TURNS).repartition(5)
    assert Counter(map(tuple, prefix_nodes(turns, ids, container).collect())) == plain_nodes(talks)


def test_nulls_ties_and_rows_without_conversation(spark):
    rows = [(1, None, None, None, ""), (1, 0, "user", "b", ""), (2, 7, "", "", ""), (2, 8, "user", "b", ""),
            (None, 0, "user", "lost", ""), (3, 0, "user", "b", ""), (3, 0, "user", "b", "")]
    b = ("user", "b")
    want = plain_nodes({1: [("", ""), b], 2: [("", ""), b], 3: [b, b]})
    assert Counter(map(tuple, prefix_nodes(spark.createDataFrame(rows, TURNS)).collect())) == want


def test_empty_table(spark):
    assert prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0
