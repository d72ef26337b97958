"""Survival, payouts, double charges, people and forecasts on small rows worked out by hand.

All members, amounts and tax ids are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from recaudo.operators import forecast, kpis
from recaudo.operators.payments import double_charges
from recaudo.operators.settlements import payout_statement
from recaudo.plans import master
from recaudo.plans.store import TableStore
from recaudo.session import run_folder
from recaudo.sources.staging import SCHEMAS

D = dt.date


def rows(spark, name, *given):
    """Rows of a staging table; columns that aren't given are null."""
    fields = SCHEMAS[name].fields
    return spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in given], SCHEMAS[name])


def payment(key, subscription, day, amount, status="OK"):
    return {"payment_id": key, "subscription_id": subscription, "fecha_pago": day, "estado_pago": status,
            "monto_pagado": None if amount is None else Decimal(amount)}


def test_survival_counts_live_subscriptions_while_they_are_seen(spark):
    start = D(2025, 10, 2)  # 90 days before the end

    def sub(key, recruiter, end=None, begin=start):
        return {"subscription_id": key, "captador_id": recruiter, "fecha_inicio": begin, "fecha_fin": end}

    subs = rows(spark, "subscriptions", sub(1, 1, D(2025, 10, 2)), sub(2, 2, D(2025, 11, 1)), sub(2, 2, D(2025, 11, 1)), sub(3, 1), sub(4, 2, D(2026, 5, 1)),
                sub(5, 1, begin=D(2025, 12, 1)), sub(6, 1, D(2025, 10, 1)), sub(7, 1, begin=None), sub(8, 1, begin=D(2026, 1, 1)),
                sub(9, None, begin=D(2025, 12, 31)), sub(10, 99, D(2025, 12, 31), D(2025, 12, 31)))
    recruiters = rows(spark, "captadores", {"captador_id": 1, "canal": "Web "}, {"captador_id": 2, "canal": "web"})
    got = {(r.canal, r.periodo): (r.en_riesgo, r.bajas, r.supervivencia) for r in kpis.subscription_survival(subs, recruiters, D(2025, 12, 31)).collect()}
    assert got == {("web", 0): (5, 1, 0.8), ("web", 1): (4, 1, pytest.approx(0.6)), ("web", 2): (2, 0, pytest.approx(0.6)),
                   ("web", 3): (2, 0, pytest.approx(0.6)), (None, 0): (2, 1, 0.5)}


def test_payouts_have_one_owner(spark):
    subs = rows(spark, "subscriptions", *[{"subscription_id": s, "organizacion_id": o} for s, o in [
        (1, 10), (1, 10), (2, 20), (3, 10), (3, 20), (4, 99), (5, 10), (5, 99)]])
    paid = [payment(k, s, day, 1) for k, s, day in [
        (1, 1, D(2024, 1, 30)), (1, 1, None), (2, 1, None), (2, 5, None), (3, 1, D(2024, 2, 1)), (3, 2, D(2024, 1, 1)), (4, 3, None), (5, 4, None),
        (6, None, D(2023, 1, 1))]]
    settled = [{"settlement_id": i, "payment_id": k, "fecha_abono": day, "monto_abonado": None if m is None else Decimal(m)}
               for i, (k, day, m) in enumerate([(1, D(2024, 2, 3), 5), (1, D(2024, 2, 9), 6), (1, D(2024, 1, 31), 7), (2, D(2024, 2, 1), 8),
                                                (3, D(2024, 2, 1), 9), (4, D(2024, 2, 1), 10), (5, D(2024, 2, 1), 11), (6, D(2024, 2, 1), 12),
                                                (7, D(2024, 2, 1), None), (1, None, 99)])]
    organizations = rows(spark, "organizaciones", {"organizacion_id": 10, "nombre_org": "Diez"}, {"organizacion_id": 20, "nombre_org": "Veinte"})
    got = payout_statement(subs, rows(spark, "payments", *paid), rows(spark, "settlements", *settled, settled[0]), organizations)
    assert {tuple(r) for r in got.collect()} == {
        (10, D(2024, 2, 1), "Diez", 2, 19, 11), (10, D(2024, 1, 1), "Diez", 1, 7, 0), (None, D(2024, 2, 1), None, 5, 42, 21)}


def test_payouts_hold_no_subscription_in_memory(spark):
    # One made-up subscription may hold most payments: they must neither be sorted nor grouped where they meet it.
    given = [rows(spark, name, {}) for name in ("subscriptions", "payments", "settlements", "organizaciones")]
    plan = payout_statement(*given)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [subscription_id" in plan and "SortMergeJoin [subscription_id" not in plan
    assert "keys=[payment_id" not in plan


def test_double_charges(spark):
    day = D(2024, 3, 5)
    given = [payment(1, 1, day, 10), payment(1, 1, day, 12), payment(2, 1, D(2024, 3, 31), 30), payment(3, 1, D(2024, 4, 1), 5),
             payment(4, 2, day, 5), payment(4, 2, day, 5), payment(5, 2, day, -5), payment(6, 2, day, 5, "ok"), payment(7, None, day, 5),
             payment(8, 2, None, 5), payment(9, 2, day, None)]
    got = double_charges(rows(spark, "payments", *given)).collect()
    assert [tuple(r) for r in got] == [(1, D(2024, 3, 1), 2, 42, 12, [1, 2])]


def test_people_are_linked_through_chains_of_tax_ids(spark):
    # Valid made-up tax ids: 11111111-1, 22222222-2 and 33333333-3.
    members = spark.createDataFrame([
        (5, "11.111.111-1"), (3, " 11111111-1"), (3, "222222222"), (9, "22222222-2"), (7, "33333333-3"), (8, "33333333-4"), (2, "33333333-4"),
        (1, None), (4, None), (9, None)], "socio_id long, rut string")
    people = master.merge_members(TableStore(spark, run_folder(spark, "test-master")), members)
    assert {r.socio_id: r.persona_id for r in people.collect()} == {3: 3, 5: 3, 9: 3, 7: 7, 8: 8, 2: 2, 1: 1, 4: 4}
    subs = rows(spark, "subscriptions", *[{"subscription_id": s, "socio_id": m} for s, m in [(1, 3), (1, 5), (2, 9), (3, 7), (3, 3), (4, None), (None, 7)]])
    repeated = payment(1, 1, None, 10)
    paid = rows(spark, "payments", repeated, repeated, payment(2, 1, None, 5), payment(3, 2, None, None), payment(4, 3, None, 7), payment(5, 3, None, 9, "FAIL"))
    got = {r.persona_id: tuple(r)[1:] for r in master.giving_per_person(people, subs, paid).collect()}
    assert got == {3: ([3, 5, 9], 3, 22), 7: ([7], 1, 7), **{key: ([key], 0, 0) for key in (1, 2, 4, 8)}}


def test_forecasts_do_not_look_ahead(spark):
    rng = random.Random(3)
    known = [(org, 4 * year + quarter, Decimal(rng.randrange(50, 150) + 3 * (year - 2019) * 4)) for org in range(12)
             for year in range(2019, 2026) for quarter in range(1, 5)]
    known = [row for row in known if row[0] != 11 or row[1] > 4 * 2025 + 1]  # begins too late for a forecast
    columns = "organizacion_id long, q int, real decimal(24,2)"

    def forecasts(collections):
        out = forecast.forecast_collections(spark.createDataFrame(collections, columns), (2025, 1), (2026, 1))
        return {(r.organizacion_id, r.anio, r.trimestre): (r.real, r.pronostico) for r in out.collect()}, out

    got, frame = forecasts(known)
    assert len(got) == 11 * 5 and all(guess >= 0 for _, guess in got.values())
    assert {key for key, (real, _) in got.items() if real is None} == {(org, 2026, 1) for org in range(11)}
    changed, _ = forecasts([(org, q, real * 50 if q > 4 * 2025 + 2 else real) for org, q, real in known])
    same = {key for key in got if key[1:] <= (2025, 3)}
    assert {key: got[key][1] for key in same} == {key: changed[key][1] for key in same} and got != changed
    errors = forecast.forecast_errors(frame, spark.createDataFrame(known, columns)).first()
    truth = {(org, q): float(real) for org, q, real in known}
    assert errors.error_anterior == pytest.approx(sum(abs(truth[org, q] - truth[org, q - 1]) for org in range(11) for q in range(8101, 8105)))
    assert errors.error_pronostico == pytest.approx(sum(abs(float(real) - guess) for real, guess in got.values() if real is not None))
    assert errors.error_pronostico < errors.error_anterior
    assert forecasts([])[0] == {}
