"""Jobs that store tables give back exactly what the plain reports compute."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recaudo.operators import fact
from recaudo.plans import queries
from recaudo.sources import incoming


def same_multiset(a, b) -> None:
    assert a.columns == b.columns, (a.columns, b.columns)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def plain_fact(spark, root):
    return fact.fact_collections(queries.staged_tables(spark, root), fact.CLASSIC, queries.AS_OF)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_stored_fact_equals_the_plain_one(spark, root):
    same_multiset(queries.fact_collections(spark, root), plain_fact(spark, root))


def test_load_warehouse_matches_fact(spark, root):
    got = queries.load_warehouse(spark, root)
    want = plain_fact(spark, root)
    renamed = got.select(
        "subscription_id_origen", "anio", "trimestre",
        *[F.col(f"{c}_origen").alias(c) for c in fact.SUBSCRIPTION_REFS
          if c not in ("socio_id", "captador_id")],
        F.col("socio_id_origen").alias("socio_id"),
        F.col("captador_id_origen").alias("captador_id"), *fact.MEASURES)
    same_multiset(renamed, want.select(*renamed.columns))
    labels = got.select("anio", "trimestre", "nombre_trimestre").distinct().collect()
    assert all(r.nombre_trimestre == f"T{r.trimestre} {r.anio}" for r in labels)


def test_incremental_refresh_equals_full_rebuild(spark, root):
    got = queries.incremental_fact_refresh(spark, root)
    stg = queries.staged_tables(spark, root)
    lines = spark.read.parquet(f"{root}/pagos_entrantes.parquet")
    stg["payments"] = incoming.merge_payments(stg["payments"], lines)
    same_multiset(got, fact.fact_collections(stg, fact.CLASSIC, queries.AS_OF))


def test_build_dimensions_counts(spark, root):
    rows = {r.dimension: r for r in queries.build_dimensions(spark, root).collect()}
    sources = {"dim_organizacion": "organizaciones", "dim_plan": "planes",
               "dim_metodo_pago": "metodos_pago", "dim_psp": "psp",
               "dim_socio": "socios", "dim_captador": "captadores"}
    for dim, table in sources.items():
        n = spark.read.parquet(f"{root}/{table}.parquet").count()
        assert rows[dim].filas == n == rows[dim].claves_distintas
        assert rows[dim].actuales == (n if dim == "dim_socio" else None)
