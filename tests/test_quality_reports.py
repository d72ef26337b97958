"""Validation and quality reports on small rows, clause by clause.

All members, files, amounts and tax ids are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recaudo.operators import members, quality
from recaudo.plans import history
from recaudo.plans.audit import now
from recaudo.sources import incoming
from recaudo.sources.staging import INCOMING_SCHEMA, SCHEMAS

D, T = dt.date, dt.datetime
GOOD = ("1", "7", "2024-02-29", "10", "9.5", "OK", "PAC")


@pytest.fixture
def lines(spark):
    """Incoming lines of (file, line, day of January 2025, payment values)."""
    def make(*given):
        return spark.createDataFrame([(file, line, T(2025, 1, day), *values) for file, line, day, values in given], INCOMING_SCHEMA)

    return make


def with_values(**changed):
    return tuple(changed.get(name, value) for name, value in zip(incoming.PAYMENT_TEXT_COLUMNS, GOOD, strict=True))


def rows(spark, name, *given):
    fields = SCHEMAS[name].fields
    return spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in given], SCHEMAS[name])


def test_null_tokens_are_matched_exactly(lines):
    texts = ["", "NA", "null", "None", "NaN", "n/a", "na", " NA", "Null", "0", "-"]
    found = incoming.normalize_nulls(lines(*[(text, i, 1, with_values(metodo_pago=text)) for i, text in enumerate(texts)]))
    assert [r.metodo_pago for r in found.orderBy("linea").collect()] == [None] * 6 + texts[6:]
    assert found.where("archivo = 'NA'").count() == 1  # the line's own place is no extract value


def test_each_failing_value_is_listed_with_its_reason(lines):
    long = "m" * 51
    given = lines(("a", 2, 1, GOOD), ("a", 3, 1, with_values(payment_id="1x", fecha_pago="31/01/2024")),
                  ("a", 4, 1, with_values(payment_id=" 12.0 ", metodo_pago=long, monto_pagado="NA")),
                  ("b", 2, 1, with_values(monto_intentado="1000000000000", fecha_pago="2025-02-30", estado_pago="x" * 21)))
    want = {("a", 3, "payment_id", "1x", "tipo"), ("a", 3, "fecha_pago", "31/01/2024", "tipo"), ("a", 4, "metodo_pago", long, "longitud"),
            ("b", 2, "monto_intentado", "1000000000000", "tipo"), ("b", 2, "fecha_pago", "2025-02-30", "tipo"),
            ("b", 2, "estado_pago", "x" * 21, "longitud")}
    assert {(r.archivo, r.linea, r.columna, r.valor, r.motivo) for r in incoming.validation_failures(given).collect()} == want
    assert [tuple(r)[3:] for r in incoming.valid_lines(given).collect()] == [(1, 7, D(2024, 2, 29), 10, Decimal("9.50"), "OK", "PAC")]


def test_a_bad_value_fails_its_delivery_only(lines):
    given = lines(("a", 2, 1, GOOD), ("a", 3, 1, with_values(payment_id="x")), ("a", 2, 2, GOOD), ("b", 2, 1, GOOD))
    assert {(r.archivo, r.extraido_en.day) for r in incoming.coerce_deliveries(given).collect()} == {("a", 2), ("b", 1)}
    log = incoming.failed_delivery_audit_rows(given).collect()
    assert [(r.estado, r.archivo_fuente, r.registros_origen, r.registros_insertados) for r in log] == [("ERROR", "a", 2, 0)]


def test_files_that_came_twice_and_late_lines(lines):
    other = with_values(monto_pagado="8")
    given = lines(("same", 2, 1, GOOD), ("same", 3, 1, other), ("same", 3, 5, other), ("same", 2, 5, GOOD), ("changed", 2, 1, GOOD),
                  ("changed", 2, 2, other), ("once", 2, 1, with_values(fecha_pago="2025-01-01")))
    assert {(r.archivo, r.entregas, r.identicas) for r in incoming.redelivered_files(given).collect()} == {("same", 2, True), ("changed", 2, False)}
    late = incoming.late_quarter_restatements(given).collect()
    assert [(r.anio, r.trimestre, r.lineas_tardias, r.pagos, r.primera_llegada.day, r.ultima_llegada.day) for r in late] == [(2024, 1, 6, 1, 1, 5)]


def test_tax_ids(spark):
    given = {1: "11.111.111-1", 2: "111111111", 3: "11111111-2", 4: None, 5: "123", 6: " 6-K", 7: "10000013-k", 8: "10000013K"}
    socios = rows(spark, "socios", *[{"socio_id": key, "rut": rut} for key, rut in given.items()])
    got = {r.socio_id: (r.rut_canonico, r.estado_rut) for r in members.rut_validation(socios).collect()}
    assert got == {1: ("11111111-1", "valido"), 2: ("11111111-1", "valido"), 3: ("11111111-2", "digito"), 4: (None, "nulo"), 5: (None, "formato"),
                   6: (None, "formato"), 7: ("10000013-K", "valido"), 8: ("10000013-K", "valido")}
    assert {(r.rut_canonico, r.miembros, tuple(r.socio_ids), r.grafias) for r in members.duplicates_by_rut(socios).collect()} == {
        ("11111111-1", 2, (1, 2), 2), ("10000013-K", 2, (7, 8), 2)}
    hashes = {r.rut: (r.rut_hash, r.miembros) for r in members.pseudonymized_ids(socios).collect()}
    assert hashes[None] == ("d41d8cd98f00b204e9800998ecf8427e", 1) and hashes["123"] == ("202cb962ac59075b964b07152d234b70", 1)


def test_a_tax_id_is_cleaned_once_and_not_for_each_digit(spark):
    socios = rows(spark, "socios", {"socio_id": 1, "rut": "11.111.111-1"})  # made up
    valid = members.rut_validation(socios).where("estado_rut = 'valido'").select("socio_id", "rut_canonico")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") <= 2  # in the filter and in the result
    assert [tuple(r) for r in valid.collect()] == [(1, "11111111-1")]


def test_subscriptions_meet_the_current_version_of_their_member(spark):
    columns = ("socio_id_origen long, comuna string, estado string, fecha_inicio_vigencia date, is_current boolean")
    versions = spark.createDataFrame([(1, "Lota", "activo", D(2020, 1, 1), False), (1, "Lebu", "baja", D(2025, 6, 30), True),
                                      (2, None, None, D(2025, 3, 31), True)], columns)
    subs = rows(spark, "subscriptions", *[{"subscription_id": s, "socio_id": m} for s, m in [(10, 1), (11, 1), (12, 2), (13, 3), (14, None)]])
    assert {tuple(r) for r in history.attach_current_member(subs, versions).collect()} == {
        (10, 1, "Lebu", "baja", D(2025, 6, 30)), (11, 1, "Lebu", "baja", D(2025, 6, 30)), (12, 2, None, None, D(2025, 3, 31))}


def test_changes_between_the_cuts_of_a_member(spark):
    columns = "fecha_corte date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["socios"].fields)
    march, june, december = D(2025, 3, 31), D(2025, 6, 30), D(2025, 12, 31)
    cuts = [(march, 1, "a", "M", 40, "Lota", None, "activo"), (december, 1, "a", "M", 41, None, D(2020, 1, 2), "activo"),
            (december, 1, "a", "M", 41, None, D(2020, 1, 2), "activo"), (june, 2, "b", "F", 30, "Lebu", None, "activo")]
    got = members.snapshot_changes(spark.createDataFrame(cuts, columns)).collect()
    assert {tuple(r) for r in got} == {(1, december, march, "edad", "40", "41"), (1, december, march, "comuna", "Lota", None),
                                      (1, december, march, "fecha_ingreso", None, "2020-01-02")}


def test_repeated_rows_and_broken_references(spark):
    plans = rows(spark, "planes", {"plan_id": 1}, {"plan_id": 1}, {"plan_id": 2}, {"plan_id": 2, "nombre_plan": "x"}, {"plan_id": 3})
    assert [tuple(r) for r in quality.row_counts({"planes": plans}).collect()] == [("planes", 5, 4, 3, 2)]
    assert {tuple(r) for r in quality.duplicate_keys({"planes": plans}).collect()} == {("planes", 1, 2, 1), ("planes", 2, 2, 2)}
    refs = {"socio_id": 1, "plan_id": 1, "organizacion_id": 1, "metodopago_id": 1, "psp_id": 1}
    subs = rows(spark, "subscriptions", {"subscription_id": 1, **refs}, {"subscription_id": 2, **refs, "plan_id": 9, "captador_id": 9},
                {"subscription_id": 3, **refs, "socio_id": None}, {"subscription_id": 3, **refs, "socio_id": None})
    tables = {"subscriptions": subs, "planes": plans, **{name: rows(spark, name, {SCHEMAS[name].fields[0].name: 1})
                                                         for name in ("socios", "organizaciones", "metodos_pago", "psp", "captadores")}}
    assert {tuple(r) for r in quality.referential_gaps(tables).collect()} == {
        (2, "plan", 9, 1), (2, "captador", 9, 1), (3, "socio", None, 2)}
    day = {"fecha_pago": D(2024, 1, 1), "monto_intentado": Decimal(5), "monto_pagado": Decimal(3)}
    tables["payments"] = rows(spark, "payments", *[{"payment_id": i, "subscription_id": s, **day} for i, s in enumerate([1, 2, 2, 3, 8, None])],
                              {"payment_id": 9, "subscription_id": 2})
    assert {r.causa: tuple(r)[1:] for r in quality.fact_drop_audit(tables).collect()} == {
        "plan": (2, 10, 6), "socio": (2, 10, 6), "suscripcion": (2, 10, 6)}
    socios = rows(spark, "socios", {"socio_id": 1}, {"socio_id": 4}, {"socio_id": 4})
    assert {tuple(r) for r in quality.members_without_subscription(socios, subs).collect()} == {
        ("socio_sin_suscripcion", 4, 4), ("suscripcion_sin_socio", 3, None)}


def test_audit_stamps_are_utc():
    assert abs(now() - T.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(seconds=5)
