"""Settlements reduced to one row per payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recaudo.functions.money import MONEY_SUM, cents, from_cents


def settlement_rollup(settlements: DataFrame) -> DataFrame:
    """One row per non-NULL ``payment_id`` of the settlements, orphans included.

    ``partes`` counts settlement rows (exact repeats count), ``monto_abonado`` sums
    the settled amounts with NULL as 0, ``dias_suma``/``dias_n`` sum and count the
    stated delays, and the first and last settlement dates bound the instalments.
    The aggregate is combined map-side, so a payment with many rows never
    concentrates in one task.
    """
    dias = F.col("dias_hasta_abono")
    settled = F.sum(F.coalesce(cents("monto_abonado"), F.lit(0)))
    return (settlements.where(F.col("payment_id").isNotNull())
            .groupBy("payment_id")
            .agg(F.count(F.lit(1)).alias("partes"),
                 settled.alias("centavos"),
                 F.sum(dias).cast("long").alias("dias_suma"),
                 F.count(dias).alias("dias_n"),
                 F.min("fecha_abono").alias("primera_fecha_abono"),
                 F.max("fecha_abono").alias("ultima_fecha_abono"))
            .select("payment_id", "partes", from_cents("centavos").alias("monto_abonado"), "dias_suma", "dias_n",
                    F.when(F.col("dias_n") > 0,
                           F.col("dias_suma").cast("double") / F.col("dias_n"))
                    .alias("dias_promedio"),
                    "primera_fecha_abono", "ultima_fecha_abono"))


def _distinct_psp(subscriptions: DataFrame) -> DataFrame:
    """Distinct (subscription_id, psp_id) pairs; a subscription with several
    providers maps to each."""
    return (subscriptions.where(F.col("subscription_id").isNotNull())
            .select("subscription_id", "psp_id").distinct())


def psp_reconciliation(subscriptions: DataFrame, payments: DataFrame,
                       settlements: DataFrame) -> DataFrame:
    """Collected successfully against settled, per provider and payment quarter.

    Payments meet the per-payment settlement rollup first, are reduced per
    (subscription, quarter), and only then take the provider: a subscription
    holding a large share of payments reaches the provider join as a few rows.
    """
    rollup = settlement_rollup(settlements).select(
        "payment_id", F.col("monto_abonado").alias("abonado"), F.lit(True).alias("liquidado"))
    ok = F.col("estado_pago") == "OK"
    settled = F.coalesce("liquidado", F.lit(False))
    rows = (payments.where(F.col("fecha_pago").isNotNull())
            .join(rollup, "payment_id", "left"))
    per_sub = (rows.groupBy("subscription_id",
                            F.year("fecha_pago").cast("int").alias("anio"),
                            F.quarter("fecha_pago").cast("int").alias("trimestre"))
               .agg(F.sum(F.when(ok, F.col("monto_pagado"))).alias("cobrado_ok"),
                    F.sum(F.coalesce("abonado", F.lit(0))).alias("abonado"),
                    F.count_if(ok & ~settled).alias("ok_sin_abono"),
                    F.count_if(~F.coalesce(ok, F.lit(False)) & settled)
                    .alias("fallidos_con_abono")))
    with_psp = per_sub.join(_distinct_psp(subscriptions), "subscription_id", "left")
    agg = (with_psp.groupBy("psp_id", "anio", "trimestre")
           .agg(F.sum("cobrado_ok").cast(MONEY_SUM).alias("cobrado_ok"),
                F.sum("abonado").cast(MONEY_SUM).alias("abonado"),
                F.sum("ok_sin_abono").cast("long").alias("pagos_ok_sin_abono"),
                F.sum("fallidos_con_abono").cast("long").alias("abonos_de_fallidos")))
    return agg.select("psp_id", "anio", "trimestre", "cobrado_ok", "abonado",
                      (F.col("cobrado_ok") - F.col("abonado")).cast(MONEY_SUM)
                      .alias("diferencia"),
                      "pagos_ok_sin_abono", "abonos_de_fallidos")


AGING_BUCKETS = [(30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180")]
AGING_LAST = "181+"


def unsettled_aging(subscriptions: DataFrame, payments: DataFrame,
                    settlements: DataFrame, corte) -> DataFrame:
    """Successful payments still unsettled at ``corte``, by provider and age bucket."""
    cut = F.lit(corte)
    settled = (settlements.where(F.col("fecha_abono") <= cut)
               .select("payment_id").distinct())
    open_ = (payments.where((F.col("estado_pago") == "OK") & (F.col("fecha_pago") <= cut))
             .distinct()
             .join(settled, "payment_id", "left_anti"))
    dias = F.datediff(cut, F.col("fecha_pago"))
    tramo = F.lit(AGING_LAST)
    for limit, label in reversed(AGING_BUCKETS):
        tramo = F.when(dias <= limit, label).otherwise(tramo)
    per_sub = (open_.groupBy("subscription_id", tramo.alias("tramo"))
               .agg(F.count(F.lit(1)).alias("pagos"), F.sum("monto_pagado").alias("monto")))
    return (per_sub.join(_distinct_psp(subscriptions), "subscription_id", "left")
            .groupBy("psp_id", "tramo")
            .agg(F.sum("pagos").cast("long").alias("pagos"),
                 F.sum("monto").cast(MONEY_SUM).alias("monto")))


def settlement_fees(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Each distinct successful payment row against what its provider settled."""
    rollup = settlement_rollup(settlements).select(
        "payment_id", F.col("monto_abonado").alias("_abonado"))
    rows = (payments.where(F.col("estado_pago") == "OK").distinct()
            .join(rollup, "payment_id", "left"))
    abonado = F.coalesce("_abonado", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)
    diferencia = (F.col("monto_pagado") - abonado).cast(MONEY_SUM)
    clase = (F.when(F.col("_abonado").isNull(), "sin_abono")
             .when(diferencia.isNull(), F.lit(None).cast("string"))
             .when(diferencia == 0, "completo")
             .when(diferencia > 0, "comision")
             .otherwise("exceso"))
    return rows.select("payment_id", "fecha_pago", "monto_pagado", abonado.alias("abonado"),
                       diferencia.alias("diferencia"), clase.alias("clase"))


LATE_DAYS = 90


def _delay_matches(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    paid = payments.distinct().select("payment_id", "subscription_id", "fecha_pago")
    rows = settlements.distinct().join(paid, "payment_id")
    reales = F.datediff("fecha_abono", "fecha_pago")
    return rows.select(
        "settlement_id", "payment_id", "fecha_pago", "fecha_abono", "dias_hasta_abono",
        reales.cast("int").alias("dias_reales"),
        (F.col("dias_hasta_abono") == reales).alias("coincide"),
        (reales > LATE_DAYS).alias("tardio"), "subscription_id")


def settlement_delays(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Stated delay of each distinct settlement row against the dates of each
    distinct payment row with its id."""
    return _delay_matches(payments, settlements).drop("subscription_id")


def settlement_delay_quantiles(subscriptions: DataFrame, payments: DataFrame,
                               settlements: DataFrame) -> DataFrame:
    """Median and 90th percentile of the actual delay per provider, as the least delay that
    so large a share of settlements doesn't exceed.

    Settlements are counted per subscription and delay before the provider is looked up,
    so a busy subscription joins as a few rows. Delays are whole days, which bounds what
    is sorted per provider by the calendar.
    """
    counts = (_delay_matches(payments, settlements).where(F.col("dias_reales").isNotNull())
              .groupBy("subscription_id", "dias_reales").agg(F.count(F.lit(1)).alias("n"))
              .join(_distinct_psp(subscriptions), "subscription_id", "left")
              .groupBy("psp_id", "dias_reales").agg(F.sum("n").alias("n")))
    provider = Window.partitionBy("psp_id")
    ranked = counts.select("psp_id", "dias_reales", "n", F.sum("n").over(provider).alias("total"),
                           F.sum("n").over(provider.orderBy("dias_reales")).alias("hasta"))

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("hasta") * 100 >= F.col("total") * percent, F.col("dias_reales"))).alias(f"p{percent}")

    return ranked.groupBy("psp_id").agg(F.sum("n").alias("n"), quantile(50), quantile(90))


def provider_fee_trend(subscriptions: DataFrame, payments: DataFrame,
                       settlements: DataFrame, psp: DataFrame) -> DataFrame:
    """Settled over paid, per provider and month of the successful charge.

    Exact settlement copies are dropped and the rest summed per payment, so a
    payment settled in instalments counts once. Only successful charges with a
    settlement enter the ratio; ``pagos_ok`` also counts those still unsettled.
    ``comision`` is paid minus settled over the settled charges: a rise in it,
    or a fall in ``razon_abonado``, points at a fee change. Charges are reduced
    per (subscription, month) before the provider join.
    """
    settled = (settlements.where(F.col("payment_id").isNotNull()).distinct()
               .groupBy("payment_id")
               .agg(F.sum(F.coalesce("monto_abonado", F.lit(0).cast("decimal(14,2)")))
                    .alias("abonado")))
    ok = (payments.where((F.col("estado_pago") == "OK") & F.col("fecha_pago").isNotNull()
                         & F.col("subscription_id").isNotNull())
          .distinct()
          .join(settled, "payment_id", "left"))
    has = F.col("abonado").isNotNull()
    per_sub = (ok.groupBy("subscription_id", F.trunc("fecha_pago", "month").alias("mes"))
               .agg(F.count(F.lit(1)).alias("pagos_ok"),
                    F.count_if(has).alias("pagos_liquidados"),
                    F.sum(F.when(has, F.col("monto_pagado"))).alias("pagado"),
                    F.sum("abonado").alias("abonado")))
    providers = _distinct_psp(subscriptions).where(F.col("psp_id").isNotNull())
    agg = (per_sub.join(providers, "subscription_id")
           .groupBy("psp_id", "mes")
           .agg(F.sum("pagos_ok").cast("long").alias("pagos_ok"),
                F.sum("pagos_liquidados").cast("long").alias("pagos_liquidados"),
                F.coalesce(F.sum("pagado"), F.lit(0)).cast(MONEY_SUM)
                .alias("monto_pagado_liquidado"),
                F.coalesce(F.sum("abonado"), F.lit(0)).cast(MONEY_SUM).alias("monto_abonado")))
    names = psp.where(F.col("psp_id").isNotNull()).select("psp_id", "nombre_psp")
    pagado, abonado = F.col("monto_pagado_liquidado"), F.col("monto_abonado")
    return (agg.join(names, "psp_id", "left")
            .select("psp_id", "nombre_psp", "mes", "pagos_ok", "pagos_liquidados",
                    "monto_pagado_liquidado", "monto_abonado",
                    (pagado - abonado).cast(MONEY_SUM).alias("comision"),
                    F.when(pagado != 0, abonado.cast("double") / pagado.cast("double"))
                    .alias("razon_abonado")))


def settlement_instalment_profile(subscriptions: DataFrame, payments: DataFrame,
                                  settlements: DataFrame) -> DataFrame:
    """Settled payments per provider, charge month and number of instalments.

    Exact settlement copies are dropped; each remaining row is one instalment.
    Per group: payments, amount settled, and the mean and largest number of days
    between a payment's first and last instalment. Payments without a date,
    subscription or provider, and settlements of unknown payments, are left out.
    Settlements are reduced per payment and charges per (subscription, month)
    before the provider join.
    """
    per_payment = (settlements.where(F.col("payment_id").isNotNull()).distinct()
                   .groupBy("payment_id")
                   .agg(F.count(F.lit(1)).alias("partes"),
                        F.sum(F.coalesce("monto_abonado", F.lit(0).cast("decimal(14,2)")))
                        .alias("abonado"),
                        F.datediff(F.max("fecha_abono"), F.min("fecha_abono")).alias("dias")))
    charges = (payments.where(F.col("fecha_pago").isNotNull()
                              & F.col("subscription_id").isNotNull())
               .select("payment_id", "subscription_id",
                       F.trunc("fecha_pago", "month").alias("mes"))
               .distinct())
    per_sub = (charges.join(per_payment, "payment_id")
               .groupBy("subscription_id", "mes", "partes")
               .agg(F.count(F.lit(1)).alias("pagos"), F.sum("abonado").alias("abonado"),
                    F.sum("dias").alias("dias_suma"), F.count("dias").alias("dias_n"),
                    F.max("dias").alias("dias_max")))
    providers = _distinct_psp(subscriptions).where(F.col("psp_id").isNotNull())
    agg = (per_sub.join(providers, "subscription_id")
           .groupBy("psp_id", "mes", "partes")
           .agg(F.sum("pagos").cast("long").alias("pagos"),
                F.sum("abonado").cast(MONEY_SUM).alias("monto_abonado"),
                F.sum("dias_suma").alias("dias_suma"), F.sum("dias_n").alias("dias_n"),
                F.max("dias_max").alias("dias_entre_max")))
    return agg.select(
        "psp_id", "mes", F.col("partes").cast("long"), "pagos", "monto_abonado",
        F.when(F.col("dias_n") > 0, F.col("dias_suma").cast("double") / F.col("dias_n"))
        .alias("dias_entre_promedio"),
        F.col("dias_entre_max").cast("int"))


def payout_statement(subscriptions: DataFrame, payments: DataFrame, settlements: DataFrame,
                     organizaciones: DataFrame) -> DataFrame:
    """What providers settled for each organization, per month of settlement.

    A payment may be staged several times, and under several subscriptions. It belongs to
    an organization if all known ones that it leads to are the same; otherwise its money is
    listed under organization NULL, for clarification. So each peso is in one row.
    ``abonado_anterior`` is the part whose payment, at its earliest date, is of an earlier month.

    Subscriptions are reduced to the range of their organizations. One subscription may hold a
    large share of all payments: they pass by its row in a hash table, so no task has to hold
    them all. Payments and settlements then meet in one sort by payment, which also brings
    together copies of a settlement and those of the same month.
    """
    named = organizaciones.select("organizacion_id", "nombre_org")
    reached = (subscriptions.select("subscription_id", "organizacion_id").join(named, "organizacion_id")
               .groupBy("subscription_id").agg(F.min("organizacion_id").alias("desde"), F.max("organizacion_id").alias("hasta")))
    paid = (payments.select("payment_id", "subscription_id", "fecha_pago")
            .join(reached.hint("shuffle_hash"), "subscription_id", "left").drop("subscription_id"))
    whole = ["settlement_id", "fecha_abono", "monto_abonado", "dias_hasta_abono"]
    settled = settlements.where(F.col("fecha_abono").isNotNull()).select(
        "payment_id", F.trunc("fecha_abono", "month").alias("mes"), *whole)
    own = Window.partitionBy("payment_id")
    listed = own.orderBy("mes", *whole)
    rows = (paid.unionByName(settled, allowMissingColumns=True)
            .select("*", F.lag("mes").over(listed).alias("mes_previo"), F.lag(F.struct(*whole)).over(listed).alias("previo"))
            .select("*", F.min("desde").over(own).alias("org_a"), F.max("hasta").over(own).alias("org_b"),
                    F.min("fecha_pago").over(own).alias("pagado"))
            .where(F.col("mes").isNotNull() & ~F.col("previo").eqNullSafe(F.struct(*whole)))
            .select(F.when(F.col("org_a") == F.col("org_b"), F.col("org_a")).alias("organizacion_id"), "mes",
                    (F.col("payment_id").isNotNull() & ~F.col("mes_previo").eqNullSafe(F.col("mes"))).alias("primero"),
                    F.coalesce("monto_abonado", F.lit(0)).alias("abonado"), (F.col("pagado") < F.col("mes")).alias("antes")))
    months = rows.groupBy("organizacion_id", "mes").agg(
        F.count_if("primero").alias("pagos"), F.sum("abonado").cast(MONEY_SUM).alias("abonado"),
        F.sum(F.when(F.col("antes"), F.col("abonado")).otherwise(0)).cast(MONEY_SUM).alias("abonado_anterior"))
    return months.join(named, "organizacion_id", "left").select(
        "organizacion_id", "mes", "nombre_org", "pagos", "abonado", "abonado_anterior")


def match_unidentified(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """For each settlement of an unknown payment, the unsettled payments that it could belong to.

    A candidate succeeded, is worth the settled amount, was made the stated number of days
    before the settlement, and has no settlement of its own. The only candidate is proposed
    if no other settlement could claim it as well.

    Settlements and payments meet by amount and day. Candidates are listed, and claims to
    them counted, once for each amount and day, however many settlements share these.
    """
    key = ["monto_abonado", "fecha_pago"]
    unknown = settlements.distinct().join(payments.select("payment_id").distinct(), "payment_id", "left_anti").select(
        "settlement_id", "monto_abonado", F.date_sub("fecha_abono", F.col("dias_hasta_abono")).alias("fecha_pago"))
    claims = unknown.groupBy(*key).agg(F.count("*").alias("reclamos"))
    free = (payments.where("estado_pago = 'OK'").select("payment_id", F.col("monto_pagado").alias("monto_abonado"), "fecha_pago")
            .distinct().join(claims, key).join(settlements.select("payment_id").distinct(), "payment_id", "left_anti"))
    claimed = F.sum("reclamos").over(Window.partitionBy("payment_id"))
    found = free.withColumn("reclamos", claimed).groupBy(*key).agg(
        F.array_sort(F.collect_list("payment_id")).alias("candidatos"), F.max("reclamos").alias("reclamos"))
    only = (F.size("candidatos") == 1) & (F.col("reclamos") == 1)
    return unknown.join(found, key, "left").select(
        "settlement_id", "monto_abonado", F.coalesce("candidatos", F.array().cast("array<long>")).alias("candidatos"),
        F.when(only, F.col("candidatos")[0]).alias("payment_id_propuesto"))
