"""Retry outcomes and top-k shares on small hand-built rows, checked by brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from recaudo.operators import kpis
from recaudo.operators.payments import payment_retry_outcomes

D = dt.date
PAYMENT_COLUMNS = ("payment_id long, subscription_id long, fecha_pago date, "
                   "monto_intentado decimal(14,2), monto_pagado decimal(14,2), "
                   "estado_pago string, metodo_pago string")


def _payment(pid, sub, day, status):
    return (pid, sub, day, Decimal("10.00"), Decimal("10.00"), status, "tarjeta")


def test_retry_outcomes_follow_days_not_ids(spark):
    rows = [
        # Month 1: success, first failure on the 3rd, same-day success (not a retry),
        # later failure, then a later success on the 9th.
        _payment(1, 7, D(2024, 1, 1), "OK"),
        _payment(2, 7, D(2024, 1, 3), "FAIL"),
        _payment(3, 7, D(2024, 1, 3), "OK"),
        _payment(4, 7, D(2024, 1, 5), "RECHAZADO"),
        _payment(5, 7, D(2024, 1, 9), "OK"),
        _payment(5, 7, D(2024, 1, 9), "OK"),  # exact repeat, counted once
        # Month 2: NULL status fails; ' OK' is not exactly OK; never recovers.
        _payment(6, 7, D(2024, 2, 2), None),
        _payment(7, 7, D(2024, 2, 4), " OK"),
        # Month 3: only successes, so no row.
        _payment(8, 7, D(2024, 3, 1), "OK"),
        # No date or no subscription: ignored.
        _payment(9, 7, None, "FAIL"),
        _payment(10, None, D(2024, 1, 3), "FAIL"),
    ]
    got = {(r.mes, r.intentos, r.fallidos, r.primer_fallo, r.reintentos, r.reintentos_ok,
            r.recuperado, r.fecha_recuperacion, r.dias_hasta_recuperar)
           for r in payment_retry_outcomes(spark.createDataFrame(rows, PAYMENT_COLUMNS))
           .collect()}
    assert got == {
        (D(2024, 1, 1), 5, 2, D(2024, 1, 3), 2, 1, True, D(2024, 1, 9), 6),
        (D(2024, 2, 1), 2, 2, D(2024, 2, 2), 1, 0, False, None, None),
    }


def test_top_k_sum_matches_sorting(spark):
    rng = random.Random(11)
    rows = []
    for quarter in (1, 2, 3):
        for holder in range(rng.randint(0, 40)):
            # Many ties and some negative amounts (reversals).
            rows.append((2024, quarter, holder, Decimal(rng.choice([-5, 0, 5, 5, 10, 20, 20]))))
    rows.append((2024, 4, 1, Decimal("3.00")))  # a quarter with a single holder
    df = spark.createDataFrame(rows, "anio int, trimestre int, socio long, x decimal(14,2)")
    for k in (1, 3, 10, 100):
        got = {(r.anio, r.trimestre): r.top
               for r in kpis._top_k_sum(df, ["anio", "trimestre"], "socio", k, 3).collect()}
        expected = {}
        for anio, trimestre, _, x in rows:
            expected.setdefault((anio, trimestre), []).append(x)
        expected = {key: sum(sorted(xs, reverse=True)[:k]) for key, xs in expected.items()}
        assert got == expected, k
