"""Benchmark passages planted in documents, exactly and with words changed."""

from __future__ import annotations

from itertools import combinations

from recaudo.llm import decontaminate


def test_planted_passages_are_found(spark, table, prose):
    items = {i: prose(f"item{i}", 10 + 3 * i, 5_000) for i in range(12)}
    benchmark = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "two words"), (3, items[3])],
                                      "item_id long, text string")
    docs, want = [(900, None), (901, ""), (902, prose("long", 30_000, 5_000))], set()
    for i, item in items.items():
        docs.append((i, prose(f"clean{i}", 300, 5_000)))
        docs.append((100 + i, f"{prose(i, 80, 5_000)} {item.upper()}! {prose(-i, 90, 5_000)}"))
        words = item.split()
        words[4] = "changed"
        docs.append((200 + i, " ".join(words)))
        want |= {(100 + i, i), (200 + i, i)}
    docs.append((None, items[5]))
    rows = decontaminate.benchmark_passages(table([*docs, docs[5]]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want | {(None, 5)}
    assert len(rows) == len(want) + 1
    whole = {r.doc_id: r.matched_words for r in rows}
    assert all(whole[100 + i] == len(item.split()) == whole[200 + i] + 1 for i, item in items.items())


def test_every_stretch_with_two_changed_words_has_a_hit():
    mask = decontaminate.MASKS[0]
    size = decontaminate.STRETCH
    windows = [{start + place for place in mask} for start in range(size - mask[-1])]
    assert all(any(not window & {a, b} for window in windows) for a in range(size) for b in range(size))


def test_empty_tables(spark, table):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_passages(table([(1, "a b c d e f g h i")]), none).count() == 0
    assert decontaminate.benchmark_passages(table([]), none).count() == 0


def test_short_items_are_found_with_every_allowed_change(spark, table, prose):
    items = {size: prose(f"short{size}", size, 5_000) for size in range(1, 13)}
    docs, want = [], set()
    for size, item in items.items():
        allowed = max(n for n in range(size) if size - n >= 0.8 * size)
        for changes in range(allowed + 2):
            for places in combinations(range(size), changes):
                words = [f"changed{i}" if i in places else word for i, word in enumerate(item.split())]
                if changes <= allowed:
                    want.add((len(docs), size, size - changes))
                docs.append((len(docs), f"before it {' '.join(words)} and after"))
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    rows = decontaminate.benchmark_passages(table(docs), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.matched_words) for r in rows} == want


def test_common_words_are_no_evidence(spark, table, prose):
    """Short items tell of a leak only if their words are too rare to meet by chance."""
    docs = table([(i, f"{prose(i, 50)} the answer is {'zebu quokka axolotl' if i == 7 else 'no'}") for i in range(200)])
    items = [(1, "answer"), (2, "the answer is"), (3, "zebu quokka axolotl"), (4, prose(9, 50)[:100]), (5, "quokka")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_passages(docs, benchmark)
    assert {r.item_id for r in found.select("item_id").distinct().collect()} == {1, 2, 3, 4, 5}
    left = decontaminate.beyond_chance(found, docs, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in left.collect()) == [(7, 3), (9, 4)]
    assert decontaminate.beyond_chance(found.limit(0), docs, benchmark).count() == 0
