"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from recaudo.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints):
    """The smallest key reachable from each, by merging over all pairs."""
    root = {key: key for key in prints}
    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {key: low if r == high else r for key, r in root.items()}
    return root


def test_groups_equal_those_of_all_pairs(table, prose):
    rng = random.Random(5)
    texts = {1: None, 2: "", 3: " \t\n", 4: "One", 5: "one", 6: "Één twee DRIE vier vijf", 7: "a b c d e f"}
    for key in range(10, 30):
        words = prose(key, 300).split()
        texts[key] = " ".join(words)
        for copy in range(1, 4):
            words[rng.randrange(300)] = "changed"
            texts[key + 100 * copy] = " ".join(words)
    texts[900] = prose(900, 20_000)
    prints = {key: plain_fingerprint(text) for key, text in texts.items()}
    want = {key: (f"{prints[key]:016x}", group) for key, group in plain_groups(prints).items()}
    rows = simhash.near_duplicates(table([*texts.items(), (12, texts[12])])).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == want
    assert len(set(plain_groups(prints).values())) < len(texts) - 10


@pytest.mark.parametrize("limit", [4, 40_000])
def test_links_connect_all_that_is_near(spark, limit):
    """Fingerprints one to nine bits apart, with a crowded variant cut into blocks or not."""
    rng = random.Random(1)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        one = rng.getrandbits(64)
        for _ in range(12):
            prints.add(one)
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                one ^= 1 << bit
    keys = {key: key for key in prints}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"), 4, limit).collect()
    root = dict(keys)
    for a, b in ((r.a % 2**64, r.b % 2**64) for r in links):
        assert (a ^ b).bit_count() <= 4
        low, high = sorted((root[a], root[b]))
        root = {key: low if r == high else r for key, r in root.items()}
    assert root == plain_groups(keys)


def test_rows_without_id_and_empty_table(table):
    rows = simhash.near_duplicates(table([(None, "a b c"), (None, "x y z"), (4, "a b c")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4)]
    assert simhash.near_duplicates(table([])).count() == 0
