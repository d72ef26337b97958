"""Data-quality reports over the staged tables: repeats, broken references,
orphans, status conflicts and billing anomalies.

Reports that count per id or per table aggregate with map-side combining, so a
hot id is reduced inside each task before any shuffle.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.functions import dates
from recaudo.functions.money import MONEY_SUM, cents, from_cents
from recaudo.functions.text import canonical_text


def _zero():
    return F.lit(0).cast("decimal(14,2)")


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, distinct ids and repeated ids of each table; its first
    column is its id.

    Rows are counted per distinct row, then per id, then per table: three
    aggregations, each combined map-side, and no join.
    """
    out = []
    for name, df in tables.items():
        ident = df.columns[0]
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = whole.groupBy(ident).agg(F.sum("_n").alias("_rows"),
                                          F.count(F.lit(1)).alias("_variants"))
        known = F.col(ident).isNotNull()
        out.append(per_id.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("filas"),
            F.coalesce(F.sum("_variants"), F.lit(0)).cast("long").alias("filas_distintas"),
            F.count_if(known).alias("ids_distintos"),
            F.count_if(known & (F.col("_rows") > 1)).alias("ids_repetidos"))
            .select(F.lit(name).alias("tabla"), "*"))
    return _union(out)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids held by more than one row of a table, with the number of distinct copies."""
    out = []
    for name, df in tables.items():
        ident = df.columns[0]
        whole = (df.where(F.col(ident).isNotNull())
                 .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")))
        per_id = whole.groupBy(ident).agg(F.sum("_n").cast("long").alias("filas"),
                                          F.count(F.lit(1)).alias("variantes"))
        out.append(per_id.where(F.col("filas") > 1).select(
            F.lit(name).alias("tabla"), F.col(ident).cast("long").alias("id"),
            "filas", "variantes"))
    return _union(out)


# Subscription references: name, subscription column, referenced table and its id.
REFERENCES = [
    ("socio", "socio_id", "socios"),
    ("plan", "plan_id", "planes"),
    ("organizacion", "organizacion_id", "organizaciones"),
    ("metodo_pago", "metodopago_id", "metodos_pago"),
    ("psp", "psp_id", "psp"),
    ("captador", "captador_id", "captadores"),
]
OPTIONAL_REFERENCES = {"captador"}


def _known_ids(df: DataFrame, column: str) -> DataFrame:
    return (df.where(F.col(column).isNotNull()).select(F.col(column).alias("_id"))
            .distinct().withColumn("_known", F.lit(True)))


def _lookup(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    return (df.join(ids, F.col(column) == F.col("_id"), "left")
            .withColumn(flag, F.coalesce("_known", F.lit(False)))
            .drop("_id", "_known"))


def referential_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Subscription references that are NULL or resolve to no row.

    A NULL recruiter is not a gap.
    """
    subs = tables["subscriptions"]
    out = []
    for ref, column, table in REFERENCES:
        ids = _known_ids(tables[table], table_id(table))
        flagged = _lookup(subs.select("subscription_id", column), column, ids, "_ok")
        gap = ~F.col("_ok")
        if ref in OPTIONAL_REFERENCES:
            gap = gap & F.col(column).isNotNull()
        out.append(flagged.where(gap).groupBy(
            "subscription_id", F.lit(ref).alias("referencia"),
            F.col(column).cast("long").alias("valor"))
            .agg(F.count(F.lit(1)).alias("filas")))
    return _union(out)


def table_id(table: str) -> str:
    return {"socios": "socio_id", "planes": "plan_id",
            "organizaciones": "organizacion_id", "metodos_pago": "metodopago_id",
            "psp": "psp_id", "captadores": "captador_id",
            "subscriptions": "subscription_id", "payments": "payment_id"}[table]


# Required references in the order their absence is blamed for a lost fact row.
DROP_CAUSES = ["organizacion", "plan", "metodo_pago", "psp", "socio"]


def fact_drop_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Dated payment detail that yields no fact row, per first missing reference.

    Payments are reduced per subscription before meeting the subscriptions, so
    the audit joins one row per subscription id, however many payments it holds.
    """
    pays = (tables["payments"].where(F.col("fecha_pago").isNotNull())
            .groupBy("subscription_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.coalesce(cents("monto_intentado"), F.lit(0))).alias("i"),
                 F.sum(F.coalesce(cents("monto_pagado"), F.lit(0))).alias("p")))
    subs = tables["subscriptions"].where(F.col("subscription_id").isNotNull())
    flagged = subs.select("subscription_id", *[c for _, c, _ in REFERENCES])
    by_ref = {ref: (column, table) for ref, column, table in REFERENCES}
    for ref in DROP_CAUSES:
        column, table = by_ref[ref]
        ids = _known_ids(tables[table], table_id(table))
        flagged = _lookup(flagged, column, ids, f"_ok_{ref}")
    causa = F.lit(None).cast("string")
    for ref in reversed(DROP_CAUSES):
        causa = F.when(~F.col(f"_ok_{ref}"), F.lit(ref)).otherwise(causa)
    per_sub = flagged.select("subscription_id", causa.alias("causa"))
    known = per_sub.select("subscription_id").distinct()
    orphan = (pays.join(known, "subscription_id", "left_anti")
              .select(F.lit("suscripcion").alias("causa"), "n", "i", "p"))
    dropped = (pays.join(per_sub.where(F.col("causa").isNotNull()), "subscription_id")
               .select("causa", "n", "i", "p"))
    return (orphan.unionByName(dropped).groupBy("causa")
            .agg(F.sum("n").cast("long").alias("filas"),
                 F.sum(from_cents("i")).cast(MONEY_SUM).alias("monto_intentado"),
                 F.sum(from_cents("p")).cast(MONEY_SUM).alias("monto_pagado")))


def fact_totals_check(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Per quarter of the corrected fact: its totals against the dated payments of
    the subscriptions it holds, weighted by their fact rows."""
    fact_q = (fact.groupBy("anio", "trimestre")
              .agg(F.sum(F.coalesce("monto_intentado", F.lit(0))).cast(MONEY_SUM)
                   .alias("fact_intentado"),
                   F.sum(F.coalesce("monto_cobrado_ok", F.lit(0))).cast(MONEY_SUM)
                   .alias("fact_pagado")))
    weights = (fact.groupBy(F.col("subscription_id_origen").alias("subscription_id"),
                            "anio", "trimestre")
               .agg(F.count(F.lit(1)).alias("w")))
    source = (payments.where(F.col("fecha_pago").isNotNull())
              .groupBy("subscription_id", dates.year("fecha_pago").alias("anio"),
                       dates.quarter("fecha_pago").alias("trimestre"))
              .agg(F.sum(F.coalesce("monto_intentado", _zero())).alias("i"),
                   F.sum(F.coalesce("monto_pagado", _zero())).alias("p")))
    src_q = (source.join(weights, ["subscription_id", "anio", "trimestre"])
             .groupBy("anio", "trimestre")
             .agg(F.sum(F.col("i") * F.col("w")).cast(MONEY_SUM).alias("fuente_intentado"),
                  F.sum(F.col("p") * F.col("w")).cast(MONEY_SUM).alias("fuente_pagado")))
    out = fact_q.join(src_q, ["anio", "trimestre"], "left")
    fi = F.coalesce("fuente_intentado", F.lit(0).cast(MONEY_SUM))
    fp = F.coalesce("fuente_pagado", F.lit(0).cast(MONEY_SUM))
    return out.select("anio", "trimestre", "fact_intentado", fi.alias("fuente_intentado"),
                      "fact_pagado", fp.alias("fuente_pagado"),
                      ((F.col("fact_intentado") == fi) & (F.col("fact_pagado") == fp))
                      .alias("cuadra"))


def orphan_records(subscriptions: DataFrame, payments: DataFrame,
                   settlements: DataFrame) -> DataFrame:
    """Payments of no subscription and settlements of no payment, per year."""
    subs = subscriptions.where(F.col("subscription_id").isNotNull()).select(
        "subscription_id").distinct()
    lost_pays = payments.join(subs, "subscription_id", "left_anti").select(
        F.lit("pago_sin_suscripcion").alias("tipo"), dates.year("fecha_pago").alias("anio"),
        F.col("payment_id").alias("ident"), F.col("monto_pagado").alias("monto"))
    pays = payments.where(F.col("payment_id").isNotNull()).select("payment_id").distinct()
    lost_sets = settlements.join(pays, "payment_id", "left_anti").select(
        F.lit("abono_sin_pago").alias("tipo"), dates.year("fecha_abono").alias("anio"),
        F.col("settlement_id").alias("ident"), F.col("monto_abonado").alias("monto"))
    return (lost_pays.unionByName(lost_sets).groupBy("tipo", "anio")
            .agg(F.count(F.lit(1)).alias("filas"),
                 F.count_distinct("ident").alias("ids"),
                 F.sum("monto").cast(MONEY_SUM).alias("monto")))


def members_without_subscription(socios: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Members no subscription holds, and subscriptions of no known member."""
    members = socios.where(F.col("socio_id").isNotNull()).select("socio_id").distinct()
    held = subscriptions.where(F.col("socio_id").isNotNull()).select("socio_id").distinct()
    idle = members.join(held, "socio_id", "left_anti").select(
        F.lit("socio_sin_suscripcion").alias("tipo"), F.col("socio_id").alias("id"),
        "socio_id")
    unknown = (subscriptions.join(members, "socio_id", "left_anti")
               .where(F.col("subscription_id").isNotNull())
               .select(F.lit("suscripcion_sin_socio").alias("tipo"),
                       F.col("subscription_id").alias("id"), "socio_id"))
    return idle.unionByName(unknown).distinct()


def exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULLs equal, text exact) with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copias"))


def payment_status_profile(payments: DataFrame) -> DataFrame:
    """Each status spelling with its rows, amount and exact and relaxed success."""
    agg = (payments.groupBy("estado_pago")
           .agg(F.count(F.lit(1)).alias("filas"),
                F.sum("monto_pagado").cast(MONEY_SUM).alias("pagado")))
    normalizado = F.upper(F.trim(F.col("estado_pago")))
    return agg.select("estado_pago", "filas", "pagado",
                      F.coalesce(F.col("estado_pago") == "OK", F.lit(False))
                      .alias("exito_exacto"),
                      normalizado.alias("normalizado"),
                      (normalizado == "OK").alias("exito_relajado"))


STATUS_CUTOFF = "2025-12-31"


def subscription_status_conflicts(subscriptions: DataFrame,
                                  cutoff: str = STATUS_CUTOFF) -> DataFrame:
    """Subscriptions whose status disagrees with their dates, or whose dates are impossible."""
    rows = subscriptions.select("subscription_id", "estado", "fecha_inicio",
                                "fecha_fin").distinct()
    estado = F.lower(F.trim("estado"))
    checks = [
        ("fin_antes_inicio", F.col("fecha_fin") < F.col("fecha_inicio")),
        ("activa_con_fin", (estado == "activa")
         & (F.col("fecha_fin") <= F.lit(cutoff).cast("date"))),
        ("cancelada_sin_fin", (estado == "cancelada") & F.col("fecha_fin").isNull()),
        ("sin_inicio", F.col("fecha_inicio").isNull()),
    ]
    kinds = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (rows.select("*", F.explode(kinds).alias("conflicto"))
            .select("subscription_id", "estado", "fecha_inicio", "fecha_fin", "conflicto"))


def payments_outside_validity(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """Dated charges before their subscription's start or after its end.

    An equi-join on the subscription id with the date range as a filter: each
    payment meets only the validity periods of its own subscription.
    """
    periods = (subscriptions.where(F.col("subscription_id").isNotNull())
               .select("subscription_id", "fecha_inicio", "fecha_fin").distinct())
    rows = (payments.where(F.col("fecha_pago").isNotNull())
            .select("payment_id", "subscription_id", "fecha_pago")
            .join(periods, "subscription_id"))
    posicion = (F.when(F.col("fecha_pago") < F.col("fecha_inicio"), "antes")
                .when(F.col("fecha_pago") > F.col("fecha_fin"), "despues"))
    return (rows.select("payment_id", "subscription_id", "fecha_pago", "fecha_inicio",
                        "fecha_fin", posicion.alias("posicion"))
            .where(F.col("posicion").isNotNull()))


def plan_amount_mismatch(subscriptions: DataFrame, payments: DataFrame,
                         planes: DataFrame) -> DataFrame:
    """Successful charges whose amount differs from their plan's monthly amount."""
    plans = (subscriptions.where(F.col("subscription_id").isNotNull())
             .select("subscription_id", "plan_id").distinct())
    amounts = (planes.where(F.col("monto_mensual").isNotNull())
               .select("plan_id", "monto_mensual").distinct())
    rows = (payments.where((F.col("estado_pago") == "OK") & F.col("monto_pagado").isNotNull())
            .select("payment_id", "subscription_id", "monto_pagado")
            .join(plans, "subscription_id")
            .join(amounts, "plan_id"))
    diferencia = (F.col("monto_pagado") - F.col("monto_mensual")).cast("decimal(14,2)")
    return (rows.select("payment_id", "subscription_id", "plan_id", "monto_pagado",
                        "monto_mensual", diferencia.alias("diferencia"))
            .where(F.col("diferencia") != 0))


# Categorical attributes checked for spelling variants, as table and column.
CONFORMANCE_ATTRIBUTES = [
    ("organizaciones", "segmento"), ("psp", "pais"), ("psp", "tipo_conciliacion"),
    ("captadores", "canal"), ("planes", "periodicidad"), ("socios", "genero"),
    ("socios", "estado"), ("socios", "comuna"),
]


def text_conformance(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values of categorical attributes sharing their canonical form with another."""
    out = []
    for table, column in CONFORMANCE_ATTRIBUTES:
        values = (tables[table].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("valor"))
                  .agg(F.count(F.lit(1)).alias("filas")))
        out.append(values.select(F.lit(f"{table}.{column}").alias("atributo"), "valor",
                                 canonical_text("valor", empty_as_null=False)
                                 .alias("canonico"), "filas"))
    allv = _union(out)
    shared = (allv.groupBy("atributo", "canonico").agg(F.count(F.lit(1)).alias("_k"))
              .where(F.col("_k") > 1).drop("_k"))
    return allv.join(shared, ["atributo", "canonico"]).select(
        "atributo", "valor", "canonico", "filas")
