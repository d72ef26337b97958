"""A small collections business worked out by hand, and jobs that stop and run again.

All members, amounts and ids are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recaudo.operators import dimensions, fact, quality
from recaudo.operators.keys import with_surrogate_key
from recaudo.plans import history, warehouse
from recaudo.plans.store import TableStore
from recaudo.session import run_folder
from recaudo.sources import csv
from recaudo.sources.staging import EXTRACT_ORDER, SCHEMAS

AS_OF = "2023-10-01"
EXTRACTS = {
    "socios": ["11,7654321-6,F,61,Arica,2022-05-04,activo", "12,,M,35,Ovalle,2022-11-20,baja", "13,,,,,,activo"],
    # 7002 is cancelled in the third quarter.
    "subscriptions": ["7001,11,4,21,8,5,31,2023-02-01,,activa", "7002,12,6,22,9,5,,2022-11-20,2023-08-15,cancelada",
                      "7003,13,4,22,8,6,32,2023-05-02,,activa"],
    "payments": ["501,7001,2023-05-10,3000,3000,OK,PAC", "502,7001,2023-06-10,3000,0,FAIL,PAC", "503,7001,2023-07-10,3000,3000,OK,PAC",
                 "504,7002,2023-06-20,8500,8500,OK,TD", "505,7003,2023-09-05,1990,1990,OK,PAC", "505,7003,2023-09-05,1990,1990,OK,PAC",
                 "506,7002,2023-07-20,8500,0,FAIL,TD"],
    # 504 is settled in two parts.
    "settlements": ["901,501,2023-05-12,2900,2", "902,504,2023-06-22,5000,2", "903,504,2023-07-02,3300,12", "904,503,2023-07-11,3000,1"],
    "planes": ["4,Semilla,3000,mensual,fijo", "6,Bosque,8500,mensual,fijo"],
    "organizaciones": ["21,Casa Abierta,,Norte,B,", "22,Refugio,,Sur,C,2019-03-01"],
    "metodos_pago": ["8,PAC,Banco Uno,cuenta", "9,TD,,tarjeta"],
    "psp": ["5,Paga Ya,CL,diaria", "6,Cobro Sur,CL,semanal"],
    "captadores": ["31,Ana P,calle,,,", "32,Leo M,web,,,"],
}
# Attempted, collected, settled, attempts, success, mean delay and ticket, by subscription and quarter of 2023.
CORRECTED = {
    (7001, 2): (6000, 3000, 2900, 2, True, 2.0, 1500.0), (7001, 3): (3000, 3000, 3000, 1, True, 1.0, 3000.0),
    (7002, 2): (8500, 8500, 8300, 1, True, 7.0, 8500.0), (7002, 3): (8500, 0, 0, 1, False, None, 0.0),
    (7003, 3): (3980, 3980, 0, 2, True, None, 1990.0)}
CLASSIC = CORRECTED | {(7002, 2): (17000, 17000, 8300, 2, True, 7.0, 8500.0)}
MEASURES = ["monto_intentado", "monto_cobrado_ok", "monto_abonado", "intentos_cobro", "exito_trimestre",
            "dias_hasta_abono_promedio", "ticket_promedio"]


def write_csv(spark, folder, name, lines, header=None):
    """One CSV file, or a file per list of lines."""
    header = header or ",".join(f.name for f in SCHEMAS[name].fields)
    spark.createDataFrame([("\n".join([header, *lines]),)], "value string").coalesce(1).write.mode("append").text(folder)
    return folder


@pytest.fixture
def store(spark):
    return TableStore(spark, run_folder(spark, "test-warehouse"))


def measured(rows):
    return {(r.subscription_id_origen, r.trimestre): tuple(r[m] for m in MEASURES) for r in rows.collect()}


LINE = ("archivo string, linea bigint, extraido_en timestamp, payment_id string, subscription_id string, "
        "fecha_pago string, monto_intentado string, monto_pagado string, estado_pago string, metodo_pago string")


def subscriptions_by_quarter(rows):
    return {(r.subscription_id_origen, r.anio, r.trimestre) for r in rows.collect()}


def joins(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_member_cuts_can_come_again(spark, store):
    cuts = [dt.date(2025, 3, 31), dt.date(2025, 6, 30), dt.date(2025, 9, 30)]
    columns = "fecha_corte date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["socios"].fields)
    joined = dt.date(2020, 1, 1)
    rows = [(cuts[0], 1, "1-9", "M", 40, "Lota", joined, "activo"), (cuts[0], 2, None, None, None, None, None, None),
            (cuts[1], 1, "1-9", "M", 40, "Lebu", joined, "activo"), (cuts[1], 1, "1-9", "M", 40, "Lebu", joined, "activo"),
            (cuts[2], 1, "1-9", "M", 40, "Lebu", joined, "activo"), (cuts[2], 2, None, None, None, None, None, None),
            (cuts[2], 3, None, None, None, None, dt.date(2030, 1, 1), None)]
    snapshots = spark.createDataFrame(rows, columns)

    def versions(table):
        return sorted((r.socio_id_origen, r.fecha_inicio_vigencia, r.fecha_fin_vigencia, r.is_current, r.socio_key)
                      for r in table.collect())

    whole = versions(history.apply_cuts(spark, store, snapshots))
    assert [v[:4] for v in whole] == [
        (1, joined, dt.date(2025, 6, 29), False), (1, cuts[1], None, True), (2, cuts[0], None, True), (3, cuts[2], None, True)]
    assert versions(history.apply_cuts(spark, store, snapshots)) == whole
    history.apply_cuts(spark, store, snapshots.where(F.col("fecha_corte") < cuts[2]), "restarted")
    assert versions(history.apply_cuts(spark, store, snapshots, "restarted")) == whole
    with pytest.raises(ValueError):
        history.apply_cuts(spark, store, snapshots.withColumn("fecha_corte", F.lit(dt.date(2025, 5, 1))))
    assert versions(history.read_history(store)) == whole


def test_repeats_are_folded_once_for_keys(spark):
    rows = spark.range(100).selectExpr("id", "md5(string(id)) as text")
    plan = with_surrogate_key(rows, "key")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate(keys=[id#") == 2  # before and after the shuffle; sizes need none


def test_money_is_added_up_in_cents(spark, sf_small):
    tables = {name: spark.read.parquet(f"{sf_small}/{name}.parquet") for name in EXTRACT_ORDER}
    sums = fact._payment_quarters(tables["payments"], tables["settlements"], fact.CLASSIC)
    assert {kind for name, kind in sums.dtypes if name.startswith("s_")} == {"bigint"}


def test_lost_revenue_is_added_up_in_cents(spark, sf_small):
    tables = {name: spark.read.parquet(f"{sf_small}/{name}.parquet") for name in EXTRACT_ORDER}
    plan = quality.fact_drop_audit(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(coalesce(cast((monto_pagado" in plan


def test_keys_do_not_depend_on_the_plan(spark, data_dir):
    members = spark.read.parquet(os.path.join(data_dir, "sf0.01", "socios.parquet"))
    members = members.union(members.limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("n"))
    names = ["spark.sql.exchange.reuse", "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions"]
    old, found = [spark.conf.get(name) for name in names], []
    try:
        for values in (("true", "true", "8"), ("false", "false", "32")):
            for name, value in zip(names, values, strict=True):
                spark.conf.set(name, value)
            rows = with_surrogate_key(members, "key").collect()
            assert sorted(r.key for r in rows) == list(range(1, len(rows) + 1)) and len(rows) == members.count()
            found.append({(r.key, str(r)) for r in rows})
    finally:
        for name, value in zip(names, old, strict=True):
            spark.conf.set(name, value)
    assert found[0] == found[1]


def test_each_file_is_bound_by_its_own_header(spark, store):
    folder = write_csv(spark, f"{store.root}/mixed", "psp", ["1,P,CL,auto"])
    write_csv(spark, folder, "psp", ["CL,2,Q,auto"], "pais,psp_id,nombre_psp,tipo_conciliacion")
    columns = [f.name for f in SCHEMAS["psp"].fields]
    assert sorted(map(tuple, csv.read_extract(spark, folder, columns).collect())) == [
        ("1", "P", "CL", "auto"), ("2", "Q", "CL", "auto")]
    with pytest.raises(csv.ExtractError):
        csv.read_extract(spark, folder, columns, require_all=True)
    write_csv(spark, folder, "psp", ["3"], "unknown")
    with pytest.raises(csv.ExtractError):
        csv.read_extract(spark, folder, columns)
    ragged = write_csv(spark, f"{store.root}/ragged", "psp", ["1,P,CL,auto,more"])
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        csv.read_extract(spark, ragged, columns).collect()
