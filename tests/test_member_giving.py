"""Certificates, movements of giving, lapse risks, past reports and unidentified settlements
on small rows worked out by hand.

All members, tax ids and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from recaudo.operators import giving, lapse, reported
from recaudo.operators.settlements import match_unidentified
from recaudo.sources.staging import INCOMING_SCHEMA
from tests.test_giving_reports import payment, rows

D = dt.date


def test_donations_are_certified_for_one_person_and_one_organization(spark):
    # Valid made-up tax ids: 11111111-1, 22222222-2 and 33333333-3; 33333333-4 has a wrong digit.
    members = rows(spark, "socios", *[{"socio_id": s, "rut": r} for s, r in [
        (1, "11.111.111-1"), (1, "11111111-1"), (2, "111111111"), (3, "22222222-2"), (4, "33333333-4"), (5, None)]])
    subs = rows(spark, "subscriptions", *[{"subscription_id": i, "socio_id": s, "organizacion_id": o} for i, s, o in [
        (1, 1, 10), (2, 2, 10), (3, 3, 10), (4, 4, 10), (5, 1, 99), (6, 3, 20), (6, 3, 10), (7, 1, 20)]])
    organizations = rows(spark, "organizaciones", {"organizacion_id": 10, "nombre_org": "Diez"}, {"organizacion_id": 20, "nombre_org": "Veinte"})
    day, later = D(2024, 12, 31), D(2025, 1, 1)
    paid = [payment(1, 1, later, 5), payment(1, 1, day, 7), payment(2, 2, day, -2), payment(3, 7, day, None),  # certified
            payment(4, 1, day, 10), payment(4, 3, day, 11), payment(5, 4, day, 20), payment(6, 5, day, 30), payment(7, 6, day, 40),
            payment(8, None, later, 50), payment(9, 1, day, 99, "ok"), payment(10, 1, None, 99)]
    donated = giving.donations(rows(spark, "payments", *paid, paid[0]), subs, members, organizations)
    assert {r.payment_id: r.motivo for r in donated.collect()} == {
        1: None, 2: None, 3: None, 4: "varios_rut", 5: "sin_rut", 6: "sin_organizacion", 7: "varias_organizaciones", 8: "sin_rut"}
    assert {tuple(r) for r in giving.donation_certificates(donated, organizations).collect()} == {
        ("11111111-1", 10, 2024, "Diez", 2, 5), ("11111111-1", 20, 2024, "Veinte", 1, 0), (None, None, 2024, None, 4, 101), (None, None, 2025, None, 1, 50)}


def test_donations_are_grouped_after_they_leave_their_subscription(spark):
    # One made-up subscription may hold most payments: they must neither be sorted nor grouped where they meet it.
    given = [rows(spark, name, {}) for name in ("payments", "subscriptions", "socios", "organizaciones")]
    plan = giving.donations(*given)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [subscription_id" in plan and "SortMergeJoin [subscription_id" not in plan
    assert re.search(r"Exchange hashpartitioning\(payment_id#\w+, \d+\), REPARTITION_BY_COL", plan)


def test_each_change_of_giving_has_one_cause(spark):
    subs = rows(spark, "subscriptions", *[{"subscription_id": i, "socio_id": s, "organizacion_id": o} for i, s, o in [
        (1, 1, 10), (1, 1, 10), (2, 2, 10), (3, 1, 10), (4, None, 10), (5, 5, 20)]])
    given = [payment(1, 1, D(2025, 1, 9), 10), payment(2, 3, D(2025, 2, 9), 5), payment(3, 1, D(2025, 4, 1), 20), payment(4, 1, D(2025, 10, 1), 8),
             payment(5, 2, D(2025, 4, 1), 100), payment(6, 2, D(2025, 7, 1), 60), payment(7, 2, D(2025, 10, 1), 10), payment(8, 2, D(2025, 12, 1), -10),
             payment(9, 4, D(2024, 1, 1), 77), payment(10, 5, D(2026, 1, 1), 77), payment(11, 1, D(2025, 1, 9), 77, "FAIL")]
    got = giving.giving_movements(subs, rows(spark, "payments", *given, given[0]), (2025, 4)).collect()
    assert sorted(tuple(r) for r in got) == [  # organization, quarter, opening, new, regained, raised, lowered, lost, closing
        (10, 2025, 1, 0, 15, 0, 0, 0, 0, 15), (10, 2025, 2, 15, 100, 0, 5, 0, 0, 120),
        (10, 2025, 3, 120, 0, 0, 0, -40, -20, 60), (10, 2025, 4, 60, 0, 8, 0, 0, -60, 8)]


def test_risks_follow_what_was_known(spark):
    rng = random.Random(5)
    subs = rows(spark, "subscriptions", *[{"subscription_id": s, "fecha_fin": D(2024, 11, 30) if s % 10 == 0 else None} for s in range(1, 150)])

    def pays(s, year, quarter):
        return rng.random() < (s % 9 + 0.5) / 9 and not (s % 10 == 0 and year == 2025)

    given = [payment(i, s, D(year, 3 * quarter - 1, 5), 9) for i, (s, year, quarter) in enumerate(
        (s, year, quarter) for s in range(1, 160) for year in (2022, 2023, 2024, 2025) for quarter in (1, 2, 3, 4) if pays(s, year, quarter))]

    def scores(payments):
        out = lapse.lapse_risks(subs, rows(spark, "payments", *payments), (2025, 1), (2026, 1))
        return {tuple(r)[:3]: (r.sin_pago, r.riesgo) for r in out.collect()}, out

    got, frame = scores(given)
    paid = {(p["subscription_id"], p["fecha_pago"].year * 4 + (p["fecha_pago"].month + 2) // 3) for p in given}
    assert set(got) == {(s, (q - 1) // 4, (q - 1) % 4 + 1) for s in range(1, 160) for q in range(8101, 8106)
                        if any((s, q - back) in paid for back in (1, 2, 3, 4))}
    assert all(0 <= risk <= 1 and lapsed == (None if (year, quarter) == (2026, 1) else (s, year * 4 + quarter) not in paid)
               for (s, year, quarter), (lapsed, risk) in got.items())
    changed, _ = scores([p for p in given if p["fecha_pago"] < D(2025, 4, 1)])
    known = {key for key in got if key[1:] <= (2025, 2)}
    assert {key: got[key][1] for key in known} == {key: changed[key][1] for key in known}
    errors = lapse.risk_errors(frame).first()
    past = [(float(lapsed), risk) for lapsed, risk in got.values() if lapsed is not None]
    share = sum(lapsed for lapsed, _ in past) / len(past)
    assert errors.error_riesgo == pytest.approx(sum((risk - lapsed) ** 2 for lapsed, risk in past) / len(past))
    assert errors.error_promedio == pytest.approx(sum((share - lapsed) ** 2 for lapsed, _ in past) / len(past))
    assert errors.error_riesgo < 0.9 * errors.error_promedio


def line(number, arrived, key, day, amount, status="OK", file="a.csv"):
    """A made-up incoming payment line, all text."""
    return (file, number, arrived, key, "1", day, amount, amount, status, "PAC")


def test_collections_as_they_were_known(spark):
    staged = [payment(1, 1, D(2024, 12, 5), 10), payment(1, 1, D(2024, 12, 9), 5), payment(2, 1, D(2025, 2, 10), 7), payment(3, 1, D(2025, 2, 11), 3, "FAIL"),
              payment(4, 1, None, 99), payment(5, 1, D(2025, 9, 1), 99)]
    utc = dt.timezone.utc
    lines = [line(1, dt.datetime(2025, 2, 28, 23, 59, tzinfo=utc), "1", "2024-12-05", "20"),   # corrects both staged rows
             line(2, dt.datetime(2025, 2, 28, 23, 59, tzinfo=utc), "1", "2024-12-05", "21"),   # wins over the line before it
             line(1, dt.datetime(2025, 3, 1, tzinfo=utc), "2", "2025-02-10", "1"),             # replaced on the same day
             line(1, dt.datetime(2025, 3, 1, 5, tzinfo=utc), "2", "2024-11-30", "7", file="b.csv"),  # moves to another quarter
             line(3, dt.datetime(2025, 1, 1, tzinfo=utc), "3", "2025-02-30", "500")]           # no such day: not valid
    incoming = spark.createDataFrame(lines, INCOMING_SCHEMA)
    payments = rows(spark, "payments", *staged, staged[0])
    versions = reported.payment_versions(payments, incoming)
    known = {(r.payment_id, r.monto_pagado): (r.conocido_desde, r.conocido_hasta) for r in versions.collect()}
    assert known[1, 10] == (D(2024, 12, 5), D(2025, 2, 28)) and known[1, 21] == (D(2025, 2, 28), None)
    assert known[2, 1] == (D(2025, 3, 1), D(2025, 3, 1)) and (1, 20) not in known and (4, 99) not in known

    def report(arrivals):
        out = reported.collections_at_month_ends(reported.payment_versions(payments, arrivals), D(2025, 1, 31), D(2025, 3, 31))
        return sorted(tuple(r) for r in out.collect())

    got = report(incoming)
    assert got == [(D(2025, 1, 31), 2024, 4, 1, 15, None), (D(2025, 2, 28), 2024, 4, 1, 21, 6), (D(2025, 2, 28), 2025, 1, 2, 7, 7),
                   (D(2025, 3, 31), 2024, 4, 2, 28, 7), (D(2025, 3, 31), 2025, 1, 1, 0, -7)]
    assert [r for r in report(incoming.where("extraido_en < '2025-03-01'")) if r[0] < D(2025, 3, 1)] == got[:3]


def test_settlements_find_their_only_payment(spark):
    paid = [payment(1, 1, D(2025, 1, 1), 10), payment(2, 1, D(2025, 1, 2), 20), payment(3, 1, D(2025, 1, 2), 20), payment(4, 1, D(2025, 1, 3), 30),
            payment(5, 1, D(2025, 1, 4), 40), payment(6, 1, D(2025, 1, 5), 50, "FAIL"), payment(7, 1, D(2025, 1, 6), 60), payment(7, 1, D(2025, 1, 7), 60)]
    settled = [{"settlement_id": i, "payment_id": p, "fecha_abono": D(2025, 1, day + 2), "dias_hasta_abono": 2, "monto_abonado": None if m is None else Decimal(m)}
               for i, p, day, m in [(1, 91, 1, 10), (2, 92, 2, 20), (3, 93, 3, 30), (4, None, 3, 30), (5, 5, 4, 40), (6, 95, 4, 40), (7, 96, 5, 50),
                                    (8, 97, 6, 60), (9, 98, 7, 60), (10, 99, 1, None)]]
    got = match_unidentified(rows(spark, "payments", *paid, paid[0]), rows(spark, "settlements", *settled, settled[0])).collect()
    assert {r.settlement_id: (r.candidatos, r.payment_id_propuesto) for r in got} == {
        1: ([1], 1), 2: ([2, 3], None), 3: ([4], None), 4: ([4], None), 6: ([], None), 7: ([], None), 8: ([7], None), 9: ([7], None), 10: ([], None)}
    assert len(got) == 9
