"""Personal data: the base against plain patterns, what is added, and redaction.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from recaudo.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else False,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


def texts():
    rng = random.Random(8)
    pieces = ["ana", "@", ".", "mail.com", "10", "255", "256", "+56", " ", "-", "(", ")", "9", "4111", "1111", "é", "🙂",
              "4111 1111 1111 1111", "+56 9 1234 5678", "10.0.0.1", "x.y@b-c.org", ",", "0", "\n"]
    made = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 40))) for _ in range(1_500)]
    return [None, "", "1" * 50_000, "a" * 50_000 + "@", "+1" + " 2" * 20_000, "a.b@c.d@e.f", "1.2.3.4.5.6.7.8", *made]


def test_base_equals_plain_patterns(table):
    rows = personal_data.find_personal_data(table(enumerate(texts()))).select("doc_id", "base_spans", "spans").collect()
    got = {r.doc_id: [tuple(s) for s in r.base_spans] for r in rows}
    assert got == {i: plain_spans(text) for i, text in enumerate(texts())}
    assert all(set(r.base_spans) <= set(r.spans) for r in rows)


def test_side_by_side_cards_are_added(table):
    card = "4111 1111 1111 1111"
    rows = [(i, f"paid with {card} on day {i}") for i in range(60)]
    rows += [(100 + i, f"order 1234 5678 1234 567{i % 8 + 1} shipped") for i in range(20)]
    rows.append((999, f"cards {card} {card} here"))
    found = personal_data.find_personal_data(table(rows)).where("doc_id = 999").first()
    assert found.base_spans == []
    assert [tuple(s) for s in found.spans] == [("card", 6, 25), ("card", 26, 45)]


def test_addresses_behind_other_numbers_are_added(table):
    rows = [(i, f"host ({i}.0.0.{i % 200}) is up") for i in range(200)]
    rows += [(900, "route 400.10.0.0.1 now"), (901, "version 400.500.600.700 now")]
    found = personal_data.find_personal_data(table(rows)).where("doc_id >= 900").orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.base_spans] for r in found] == [[], []]
    assert [[tuple(s) for s in r.spans] for r in found] == [[("ip", 10, 18)], []]


def test_threshold_is_where_enough_is_right():
    assert personal_data._threshold([(0.9, 1.0, 9), (0.5, 0.0, 1), (0.4, 0.0, 1)]) == 0.5
    assert personal_data._threshold([(0.5, 1.0, 8), (0.5, 0.0, 2)]) == float("inf")


def test_redaction(table):
    docs = table([(1, "write to ana@mail.com or +56 9 1234 5678."), (2, None), (3, "nothing"), (3, "nothing"),
                  (None, "ñ 10.0.0.1")]).withColumn("spans", F.lit("own"))
    rows = personal_data.redact(docs)
    assert rows.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "", r.spans) for r in rows.collect()) == [
        (0, "ñ [ip]", "own"), (1, "write to [email] or [phone].", "own"), (2, "", "own"),
        (3, "nothing", "own"), (3, "nothing", "own")]
    assert personal_data.redact(table([])).count() == 0


def test_national_phones_are_added(table):
    ways = ["call (555) 123-4{:03}", "tel: (555) 123-4{:03}", "phone us at 555-123-4{:03}"]
    national = [(i, f"please {ways[i % 3].format(i)} today") for i in range(300)]
    orders = [(1_000 + i, f"order 5551234{i:03} shipped") for i in range(200)]
    abroad = [(2_000 + i, f"{'call' if i % 5 else 'or'} +1 555 123 4{i:03} now") for i in range(40)]
    other = [(3_000, "or (555) 123-4999 instead")]
    for rows in (national + orders + abroad + other, national + orders):
        found = personal_data.find_personal_data(table(rows)).select("doc_id", "text", "spans").collect()
        cut = {r.doc_id: [r.text[s.start:s.end] for s in r.spans if s.kind == "phone"] for r in found}
        assert all(cut[i] == re.findall(r"[(5][(0-9) -]+[0-9]", text) for i, text in national)
        assert not any(cut[i] for i, _ in orders)
        assert cut.get(3_000, ["(555) 123-4999"]) == ["(555) 123-4999"]
