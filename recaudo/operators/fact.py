"""The quarterly collections fact: one row per subscription and quarter with payments.

Two modes:

* ``classic`` repeats a payment once per settlement, as a plain
  payments-to-settlements join does, so a payment settled in n instalments counts
  n times in attempts and amounts; retention, churn and tenure are constants.
* ``corrected`` counts every payment row once and derives retention, churn and
  tenure from the subscription's dates.

Plan shape. Settlements are first reduced per payment (a map-side combined
aggregate), joined to payments on ``payment_id`` and aggregated per subscription
and quarter. A payment with n settlements weighs n in classic mode, which is
exactly what the row-multiplying join would give, without materialising those
rows. Only then are subscriptions joined: a subscription id staged k times
multiplies sums and counts by k and yields k rows. Aggregating before the
subscription join also removes the skew of a subscription that holds a large
share of all payments, since it leaves at most one row per quarter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recaudo.functions import dates
from recaudo.functions.money import MONEY_SUM, cents, from_cents
from recaudo.operators.dimensions import dim_time, entity_dimensions
from recaudo.operators.settlements import settlement_rollup

CLASSIC = "classic"
CORRECTED = "corrected"

SUBSCRIPTION_REFS = ["organizacion_id", "plan_id", "metodopago_id", "psp_id",
                     "socio_id", "captador_id"]

MEASURES = ["monto_intentado", "monto_cobrado_ok", "monto_abonado", "intentos_cobro",
            "exito_trimestre", "dias_hasta_abono_promedio", "ticket_promedio"]
LIFECYCLE = ["retencion_trimestral", "churn_trimestral",
             "antiguedad_suscripcion_trimestres"]
FACT_COLUMNS = ["subscription_id_origen", "anio", "trimestre", "organizacion_id",
                "plan_id", "metodopago_id", "psp_id", "socio_id", "captador_id",
                *MEASURES, *LIFECYCLE]
KEY_COLUMNS = ["organizacion_key", "tiempo_key", "plan_key", "metodopago_key",
               "psp_key", "socio_key", "captador_key"]
STORED_FACT_COLUMNS = [*KEY_COLUMNS, "subscription_id_origen", "anio", "trimestre",
                       *MEASURES, *LIFECYCLE]


def _check_mode(mode: str) -> None:
    if mode not in (CLASSIC, CORRECTED):
        raise ValueError(f"mode must be {CLASSIC!r} or {CORRECTED!r}, not {mode!r}")


def payment_detail(subscriptions: DataFrame, payments: DataFrame,
                   settlements: DataFrame) -> DataFrame:
    """Subscriptions left-joined to payments, and payments to settlements.

    A payment with n settlements repeats n times; a subscription with no payment
    gives one row with NULL payment columns; payments of unknown subscriptions
    give no row. The settled amount reads NULL as 0.
    """
    paid = payments.select("payment_id", "subscription_id", "fecha_pago",
                           "monto_intentado", "monto_pagado", "estado_pago")
    settled = settlements.select("payment_id", "monto_abonado", "dias_hasta_abono")
    held = subscriptions.select("subscription_id", *SUBSCRIPTION_REFS)
    # Subscriptions without payments are added apart: Spark splits the payments of a hot
    # subscription in an inner join, but not on the right of a left one.
    idle = held.join(paid.select("subscription_id").distinct(), "subscription_id", "left_anti")
    detail = held.join(paid.join(settled, "payment_id", "left"), "subscription_id").unionByName(
        idle, allowMissingColumns=True)
    return detail.select(
        "subscription_id", "organizacion_id", "plan_id", "metodopago_id", "psp_id",
        "socio_id", "captador_id", "fecha_pago", "monto_intentado", "monto_pagado",
        "estado_pago",
        F.coalesce("monto_abonado", F.lit(0).cast("decimal(14,2)")).alias("monto_abonado"),
        "dias_hasta_abono")


def _payment_quarters(payments: DataFrame, settlements: DataFrame, mode: str) -> DataFrame:
    """Dated payments aggregated per (subscription_id, anio, trimestre), before
    any subscription multiplicity is applied. Sums of money are in cents.

    Payments are shuffled three times on the way, so their rows are kept narrow: the quarter
    is one number and success a flag before they meet their settlements."""
    rollup = settlement_rollup(settlements).select(
        "payment_id", "partes", F.col("monto_abonado").alias("abonado"),
        "dias_suma", "dias_n")
    dated = (payments.where(F.col("fecha_pago").isNotNull()
                            & F.col("subscription_id").isNotNull())
             .select("payment_id", "subscription_id", dates.date_quarter_index("fecha_pago").alias("q"),
                     "fecha_pago", "monto_intentado", "monto_pagado",
                     F.col("estado_pago").eqNullSafe("OK").alias("ok")))
    rows = dated.join(rollup, "payment_id", "left")
    weight = (F.greatest(F.coalesce("partes", F.lit(0)), F.lit(1)).cast("long")
              if mode == CLASSIC else F.lit(1).cast("long"))
    rows = rows.select(
        "subscription_id", "q", "fecha_pago", "ok",
        (cents("monto_intentado") * weight).alias("w_intentado"),
        (cents("monto_pagado") * weight).alias("w_pagado"),
        F.coalesce(cents("abonado"), F.lit(0)).alias("abonado"),
        weight.alias("w"),
        "dias_suma", F.coalesce("dias_n", F.lit(0)).alias("dias_n"))
    return (rows.groupBy("subscription_id", "q")
            .agg(F.min("fecha_pago").alias("primera_fecha_pago"),
                 F.sum("w_intentado").alias("s_intentado"),
                 F.sum("w_pagado").alias("s_pagado"),
                 F.sum("abonado").alias("s_abonado"),
                 F.sum("w").alias("s_intentos"),
                 F.max("ok").alias("ok"),
                 F.sum("dias_suma").alias("s_dias"),
                 F.sum("dias_n").alias("s_dias_n")))


def _with_calendar(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"anio": dates.index_year("q"), "trimestre": dates.index_quarter("q")}).drop("q")


def _scaled_measures(agg: DataFrame, copies: str = "k") -> list:
    """Measures of a group whose rows are repeated ``copies`` times."""
    k = F.col(copies)
    cobrado = (from_cents("s_pagado") * k).cast(MONEY_SUM)
    intentos = (F.col("s_intentos") * k).cast("long")
    return [
        (from_cents("s_intentado") * k).cast(MONEY_SUM).alias("monto_intentado"),
        cobrado.alias("monto_cobrado_ok"),
        (from_cents("s_abonado") * k).cast(MONEY_SUM).alias("monto_abonado"),
        intentos.alias("intentos_cobro"),
        F.col("ok").alias("exito_trimestre"),
        F.when(F.col("s_dias_n") > 0,
               F.col("s_dias").cast("double") / F.col("s_dias_n"))
        .alias("dias_hasta_abono_promedio"),
        (cobrado.cast("double") / intentos).alias("ticket_promedio"),
    ]


def quarter_measures(subscriptions: DataFrame, payments: DataFrame,
                     settlements: DataFrame, mode: str = CLASSIC) -> DataFrame:
    """Collection measures per subscription and calendar quarter of the payment date.

    Sums run over all statuses; success means a status exactly ``'OK'``; the ticket
    is collected over attempts, so failed attempts lower it.
    """
    _check_mode(mode)
    copies = (subscriptions.where(F.col("subscription_id").isNotNull())
              .groupBy("subscription_id").agg(F.count(F.lit(1)).alias("k")))
    agg = _with_calendar(_payment_quarters(payments, settlements, mode).join(copies, "subscription_id"))
    return agg.select("subscription_id", "anio", "trimestre", "primera_fecha_pago",
                      *_scaled_measures(agg))


def lifecycle_columns(fecha_inicio, fecha_fin, anio, trimestre) -> list:
    """Retention, churn and tenure of one subscription row in one quarter."""
    q_start = dates.quarter_start(anio, trimestre)
    q_end = dates.quarter_end(anio, trimestre)
    start_index = dates.date_quarter_index(fecha_inicio)
    tenure = dates.quarter_index(anio, trimestre) - start_index + 1
    return [
        F.when(fecha_fin.isNull() | (fecha_fin > q_end), 1.0).otherwise(0.0)
        .alias("retencion_trimestral"),
        F.when(fecha_fin.between(q_start, q_end), 1.0).otherwise(0.0)
        .alias("churn_trimestral"),
        F.when(fecha_inicio.isNotNull() & (tenure >= 1), tenure).cast("int")
        .alias("antiguedad_suscripcion_trimestres"),
    ]


# Dimension of each subscription reference: (dimension, staging table, staging id).
REFERENCE_DIMENSIONS = {
    "organizacion_id": ("dim_organizacion", "organizaciones", "organizacion_key"),
    "plan_id": ("dim_plan", "planes", "plan_key"),
    "metodopago_id": ("dim_metodo_pago", "metodos_pago", "metodopago_key"),
    "psp_id": ("dim_psp", "psp", "psp_key"),
    "socio_id": ("dim_socio", "socios", "socio_key"),
    "captador_id": ("dim_captador", "captadores", "captador_key"),
}


def _lifecycle(mode: str) -> list:
    if mode == CLASSIC:
        return [F.lit(1.0).alias("retencion_trimestral"),
                F.lit(0.0).alias("churn_trimestral"),
                F.lit(1).cast("int").alias("antiguedad_suscripcion_trimestres")]
    return lifecycle_columns(F.col("fecha_inicio"), F.col("fecha_fin"),
                             F.col("anio"), F.col("trimestre"))


def _subscriptions(tables: dict[str, DataFrame]) -> DataFrame:
    """Every staged row of each subscription, knowing how many share its id (``k``)."""
    subs = tables["subscriptions"].where(F.col("subscription_id").isNotNull())
    return subs.select(
        "subscription_id", *SUBSCRIPTION_REFS, "fecha_inicio", "fecha_fin",
        F.count(F.lit(1)).over(Window.partitionBy("subscription_id")).alias("k"))


def _measured(tables: dict[str, DataFrame], mode: str, subs: DataFrame) -> DataFrame:
    """Quarter aggregates joined to the rows of their subscription. References are matched
    before, on one row per subscription and not on one per quarter."""
    return _with_calendar(
        _payment_quarters(tables["payments"], tables["settlements"], mode).join(subs, "subscription_id"))


def _match(rows: DataFrame, side: DataFrame, ref: str, how: str = "inner") -> DataFrame:
    """Join ``side`` (``_ref`` plus any payload) on the subscription reference.

    Members are many, but their ids take little room in files, by which Spark would judge
    that they can be sent to every task; they are joined by sorting."""
    if ref == "socio_id":
        side = side.hint("merge")
    joined = rows.join(side, F.col(ref) == F.col(f"_{ref}"), how)
    if how == "left":
        joined = joined.withColumn(ref, F.col(f"_{ref}"))
    return joined.drop(f"_{ref}")


def _list_versions(subs: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each subscription to all versions of its member.

    A member's versions, one per extract at most, are listed in a single row first, so
    members never multiply rows and the join needs no range condition.
    """
    listed = versions.groupBy(F.col("socio_id_origen").alias("_socio_id")).agg(F.array_sort(F.collect_list(F.struct(
        "fecha_inicio_vigencia", "fecha_fin_vigencia", "socio_key"))).alias("_versions"))
    return _match(subs, listed, "socio_id")


def _pick_version(rows: DataFrame) -> DataFrame:
    """Choose each row's member version: the one valid on the last day of the row's
    quarter, or the earliest if all start later."""
    day = dates.quarter_end("anio", "trimestre")
    valid = F.filter("_versions", lambda v: (v["fecha_inicio_vigencia"] <= day)
                     & (v["fecha_fin_vigencia"].isNull() | (v["fecha_fin_vigencia"] >= day)))
    return rows.withColumn(
        "socio_key", F.coalesce(F.get(valid, F.lit(0)), F.get("_versions", F.lit(0)))["socio_key"]).drop("_versions")


def fact_rows(tables: dict[str, DataFrame], mode: str = CLASSIC,
              as_of: dt.date | str | None = None,
              dimensions: dict[str, DataFrame] | None = None,
              time: DataFrame | None = None, member_versions: DataFrame | None = None) -> DataFrame:
    """The fact with both the seven surrogate keys and the natural ids.

    ``tables`` maps staging names to DataFrames. Dimensions and the time axis are
    built from them unless given. A NULL or unmatched organization, plan,
    method, provider or member drops the row; a missing recruiter keeps it with
    NULL key and id; several matches give a row each. With ``member_versions``, a
    dimension that keeps all versions of each member, a row gets the version of its quarter.
    """
    _check_mode(mode)
    dims = dimensions or entity_dimensions(tables, as_of)
    time = time if time is not None else dim_time(tables["payments"])
    subs = _subscriptions(tables)
    for ref, (dim_name, _table, key) in REFERENCE_DIMENSIONS.items():
        if ref == "socio_id" and member_versions is not None:
            subs = _list_versions(subs, member_versions)
            continue
        dim = dims[dim_name]
        if "is_current" in dim.columns:
            dim = dim.where(F.col("is_current"))
        side = dim.select(F.col(f"{ref}_origen").alias(f"_{ref}"), key)
        subs = _match(subs, side, ref, "left" if ref == "captador_id" else "inner")
    rows = _measured(tables, mode, subs)
    if member_versions is not None:
        rows = _pick_version(rows)
    rows = rows.join(time.select("tiempo_key", "anio", "trimestre"), ["anio", "trimestre"])
    return rows.select(
        *KEY_COLUMNS,
        F.col("subscription_id").alias("subscription_id_origen"), "anio", "trimestre",
        "organizacion_id", "plan_id", "metodopago_id", "psp_id", "socio_id",
        "captador_id", *_scaled_measures(rows), *_lifecycle(mode))


def fact_collections(tables: dict[str, DataFrame], mode: str = CLASSIC,
                     as_of: dt.date | str | None = None) -> DataFrame:
    """The fact with natural ids in place of surrogate keys.

    Entity dimensions hold one row per staging row (and one current member
    version per staged member), so matching a reference against the staging id
    gives the same rows, repeats included, as matching it against the
    dimension. Every aggregated quarter holds a dated payment and so has a row
    in the quarter dimension. Without keys to return, neither dimension is
    built: the plan is the measures joined to six id lists.
    """
    _check_mode(mode)
    subs = _subscriptions(tables)
    for ref, (_dim, table, _key) in REFERENCE_DIMENSIONS.items():
        ident = tables[table].columns[0]
        side = tables[table].select(F.col(ident).alias(f"_{ref}"))
        subs = _match(subs, side, ref, "left" if ref == "captador_id" else "inner")
    rows = _measured(tables, mode, subs)
    return rows.select(
        F.col("subscription_id").alias("subscription_id_origen"), "anio", "trimestre",
        "organizacion_id", "plan_id", "metodopago_id", "psp_id", "socio_id",
        "captador_id", *_scaled_measures(rows), *_lifecycle(mode))
