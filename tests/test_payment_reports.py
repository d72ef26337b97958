"""Reports on payments and their settlements, worked out by hand.

All payments, plans and members are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from recaudo.operators import kpis, quality, settlements
from recaudo.sources.staging import SCHEMAS

D = dt.date


@pytest.fixture
def rows(spark):
    def make(name, *given):
        return spark.createDataFrame([tuple(row.get(f.name) for f in SCHEMAS[name].fields) for row in given], SCHEMAS[name])

    return make


def paid(key, subscription, amount, status="OK", day=D(2024, 5, 1)):
    amount = None if amount is None else Decimal(amount)
    return {"payment_id": key, "subscription_id": subscription, "fecha_pago": day, "monto_pagado": amount, "estado_pago": status}


def test_status_spellings_and_what_they_count_as(rows):
    given = rows("payments", paid(1, 1, 5), paid(2, 1, None), paid(3, 1, 7, " ok "), paid(4, 1, 2, None), paid(5, 1, 1, "FALLO"))
    assert {tuple(r) for r in quality.payment_status_profile(given).collect()} == {
        ("OK", 2, 5, True, "OK", True), (" ok ", 1, 7, False, "OK", True), (None, 1, 2, False, None, None),
        ("FALLO", 1, 1, False, "FALLO", False)}


def test_only_whole_repeats_are_folded(rows):
    given = rows("payments", paid(1, None, 5), paid(1, None, 5), paid(1, None, 5, " OK"), paid(1, None, 6))
    found = quality.exact_duplicates(given).collect()
    assert {(r.estado_pago, r.monto_pagado, r.copias) for r in found} == {("OK", 5, 2), (" OK", 5, 1), ("OK", 6, 1)}


def test_charges_that_differ_from_the_plan(rows):
    subs = rows("subscriptions", *[{"subscription_id": s, "plan_id": p} for s, p in [(1, 1), (1, 1), (2, 2), (3, 3)]])
    plans = rows("planes", *[{"plan_id": p, "monto_mensual": None if m is None else Decimal(m)}
                             for p, m in [(1, 10), (2, 20), (2, 30), (3, None)]])
    given = rows("payments", paid(1, 1, 10), paid(2, 1, 8), paid(3, 1, 8, "ok"), paid(4, 2, 20), paid(5, 3, 1), paid(6, 9, 1), paid(7, 1, None))
    assert {tuple(r) for r in quality.plan_amount_mismatch(subs, given, plans).collect()} == {
        (2, 1, 1, 8, 10, -2), (4, 2, 2, 20, 30, -10)}


def test_delay_quantiles_per_provider(rows):
    subs = rows("subscriptions", {"subscription_id": 1, "psp_id": 1}, {"subscription_id": 1, "psp_id": 1}, {"subscription_id": 2, "psp_id": 1})
    given = rows("payments", paid(1, 1, 5), paid(2, 2, 5), paid(3, 9, 5), paid(4, 1, 5, day=None))
    days = [(1, d) for d in (1, 1, 2, 3, 4)] + [(2, d) for d in (5, 6, 7, 8, 30)] + [(3, -2), (4, 1), (8, 1)]
    money = rows("settlements", *[{"settlement_id": i, "payment_id": p, "fecha_abono": D(2024, 5, 1) + dt.timedelta(d)}
                                  for i, (p, d) in enumerate(days)])
    assert {tuple(r) for r in settlements.settlement_delay_quantiles(subs, given, money).collect()} == {
        (1, 10, 4, 8), (None, 1, -2, -2)}


def test_spellings_of_a_municipality_are_one(rows):
    names = ["Ñuñoa", " N\u0303un\u0303oa ", "\u00d1U\u00d1OA", None, ""]
    members = rows("socios", *[{"socio_id": i, "comuna": name} for i, name in enumerate(names)], {"socio_id": 0, "comuna": "Ñuñoa Norte"})
    subs = rows("subscriptions", *[{"subscription_id": i, "socio_id": i} for i in (0, 1, 2, 3, 4, 4, 7)])
    given = rows("payments", *[paid(i, i, 10, "FALLO") for i in range(8)], paid(9, 0, None, day=D(2025, 1, 1)), paid(10, 0, 3, day=None))
    assert {tuple(r) for r in kpis.revenue_by_comuna(members, subs, given).collect()} == {
        ("ñuñoa", 2024, 3, 30), ("ñuñoa", 2025, 1, None), (None, 2024, 2, 20)}


def test_distinct_payers_count_once(rows):
    subs = rows("subscriptions", *[{"subscription_id": i, "socio_id": i % 50, "organizacion_id": 1} for i in range(100)])
    given = rows("payments", *[paid(i, i % 100, 1, "OK" if i % 100 != 7 and i % 100 != 57 else "ok") for i in range(300)])
    (found,) = kpis.approx_distinct_payers(subs, given).collect()
    assert tuple(found)[:3] == (1, 2024, 2) and abs(found.socios_aprox - 49) <= 2
