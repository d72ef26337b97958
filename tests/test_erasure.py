"""Erased members leave no trace in stored tables, and incomplete deliveries change nothing.

All people and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from recaudo.plans import warehouse
from recaudo.plans.audit import AuditLog
from recaudo.plans.store import TableStore
from recaudo.session import run_folder
from recaudo.sources.staging import SNAPSHOT_SCHEMA
from tests.test_giving_reports import payment, rows

D = dt.date
AS_OF = D(2026, 1, 1)
PEOPLE = [(1, "11111111-1", "F", 40, "Lago Alto", D(2020, 1, 1), "activo"), (2, "22222222-2", "M", 50, "Lago Bajo", D(2021, 1, 1), "activo")]


def at(cut, person, **changes):
    names = [f.name for f in SNAPSHOT_SCHEMA.fields]
    return tuple({**dict(zip(names, (cut, *person))), **changes}.values())


@pytest.fixture
def tables(spark):
    reference = {"socio_id": 1, "plan_id": 1, "organizacion_id": 1, "metodopago_id": 1, "psp_id": 1, "fecha_inicio": D(2021, 1, 1)}
    given = [payment(i, 1 + i % 2, D(2024, 1 + 3 * (i % 4), 1 + i % 28), 10) for i in range(80)]
    return {"socios": rows(spark, "socios", *[dict(zip(SNAPSHOT_SCHEMA.names[1:], p)) for p in PEOPLE]),
            "subscriptions": rows(spark, "subscriptions", *[{**reference, "subscription_id": s, "socio_id": s} for s in (1, 2)]),
            "payments": rows(spark, "payments", *given), "settlements": rows(spark, "settlements"),
            "planes": rows(spark, "planes", {"plan_id": 1}), "organizaciones": rows(spark, "organizaciones", {"organizacion_id": 1}),
            "metodos_pago": rows(spark, "metodos_pago", {"metodopago_id": 1}), "psp": rows(spark, "psp", {"psp_id": 1}),
            "captadores": rows(spark, "captadores")}


def test_an_incomplete_delivery_is_refused(spark, tables):
    store = TableStore(spark, run_folder(spark, "test-guard"))
    audit = AuditLog(spark, f"{store.root}/_audit")

    def load(condition):
        delivered = tables | {"payments": tables["payments"].where(condition)}
        return warehouse.load_if_complete(spark, store, audit, AS_OF, tables=delivered)

    assert load("true") == warehouse.GuardedLoad([], 4)
    visible = store.current()
    refused = load("month(fecha_pago) <> 4 and payment_id not in (2, 6, 10)")  # all of one quarter, 3 of 20 of another
    assert refused == warehouse.GuardedLoad([(2024, 2), (2024, 3)], 3) and not refused.published
    assert store.current() == visible
    assert load("payment_id not in (2, 6)").published  # exactly a tenth of a quarter
    states = [(r.estado, r.mensaje) for r in audit.read().orderBy("fecha_inicio").collect()]
    assert [s for s, _ in states] == ["OK", "ERROR", "OK"] and "T2 2024, T3 2024" in states[1][1]
