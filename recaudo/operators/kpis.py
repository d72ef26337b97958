"""Collection KPIs over the quarterly fact and the staged payments.

Every report aggregates first and joins descriptive attributes afterwards, so
the joins run on a handful of rows per quarter instead of on the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recaudo.functions import dates
from recaudo.functions.text import canonical_text

MONEY_SUM = "decimal(24,2)"


def _money_sum(column: str):
    return F.sum(column).cast(MONEY_SUM)


def _ratio(num, den):
    """num / den as a double, NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def quarterly_revenue(fact: DataFrame, organizaciones: DataFrame) -> DataFrame:
    """Attempted, collected and settled amounts per quarter and organization."""
    agg = (fact.groupBy("anio", "trimestre", "organizacion_id")
           .agg(_money_sum("monto_intentado").alias("monto_intentado"),
                _money_sum("monto_cobrado_ok").alias("monto_cobrado"),
                _money_sum("monto_abonado").alias("monto_abonado"),
                F.count(F.lit(1)).alias("filas")))
    names = organizaciones.select("organizacion_id", "nombre_org")
    return agg.join(names, "organizacion_id").select(
        "anio", "trimestre", "organizacion_id", "nombre_org", "monto_intentado",
        "monto_cobrado", "monto_abonado", "filas")


def average_ticket(fact: DataFrame) -> DataFrame:
    """Total collected over total charge attempts per quarter and provider.

    Never a mean of the per-row tickets: failed attempts lower the ticket.
    """
    agg = (fact.groupBy("anio", "trimestre", "psp_id")
           .agg(_money_sum("monto_cobrado_ok").alias("cobrado"),
                F.sum("intentos_cobro").cast("long").alias("intentos")))
    return agg.select("anio", "trimestre", "psp_id", "cobrado", "intentos",
                      _ratio(F.col("cobrado"), F.col("intentos")).alias("ticket_promedio"))


def success_rate(fact: DataFrame) -> DataFrame:
    """Share of subscription-quarters with a successful charge, per quarter and plan."""
    agg = (fact.groupBy("anio", "trimestre", "plan_id")
           .agg(F.count(F.lit(1)).alias("filas"),
                F.count_if(F.col("exito_trimestre")).alias("exitosas")))
    return agg.select("anio", "trimestre", "plan_id", "filas", "exitosas",
                      (F.col("exitosas") / F.col("filas")).alias("tasa_exito"))


def retention_churn(subscriptions: DataFrame, time: DataFrame) -> DataFrame:
    """Per quarter of ``time``: subscriptions live in it, those ending in it, and the rates.

    The base holds rows started by the quarter's last day and not ended before its
    first day. Subscriptions are first counted per (start quarter, end quarter),
    a table whose size depends on the calendar span only; that small table is
    then matched against the quarters by range.
    """
    subs = subscriptions.where(F.col("fecha_inicio").isNotNull())
    spans = (subs.select(dates.date_quarter_index("fecha_inicio").alias("qi"),
                         dates.date_quarter_index("fecha_fin").alias("qf"))
             .groupBy("qi", "qf").agg(F.count(F.lit(1)).alias("n")))
    quarters = time.select("anio", "trimestre",
                           dates.quarter_index("anio", "trimestre").alias("q"))
    # One row per calendar quarter: bounded by the date span, safe to broadcast.
    live = spans.join(F.broadcast(quarters),
                      (F.col("qi") <= F.col("q"))
                      & (F.col("qf").isNull() | (F.col("qf") >= F.col("q"))))
    agg = (live.groupBy("anio", "trimestre")
           .agg(F.sum("n").cast("long").alias("base"),
                F.sum(F.when(F.col("qf") == F.col("q"), F.col("n")).otherwise(0))
                .cast("long").alias("bajas")))
    churn = F.col("bajas") / F.col("base")
    return agg.where(F.col("base") > 0).select(
        "anio", "trimestre", "base", "bajas", (F.lit(1.0) - churn).alias("retencion"),
        churn.alias("churn"))


def recruiter_performance(fact: DataFrame, captadores: DataFrame) -> DataFrame:
    """Per year and recruiter (no or unknown recruiter as one NULL group)."""
    agg = (fact.groupBy("anio", "captador_id")
           .agg(F.count_distinct("subscription_id_origen").alias("suscripciones"),
                _money_sum("monto_cobrado_ok").alias("cobrado"),
                F.count_if(F.col("exito_trimestre")).alias("trimestres_exitosos"),
                F.count(F.lit(1)).alias("filas")))
    attrs = captadores.select("captador_id", "canal", "campania")
    return agg.join(attrs, "captador_id", "left").select(
        "anio", "captador_id", "canal", "campania", "suscripciones", "cobrado",
        "trimestres_exitosos", "filas")


def top_organizations(revenue: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` organizations collecting most in each quarter (ties by lower id).

    Ranking runs on the per-quarter revenue table, one row per organization and
    quarter, so each window partition holds a quarter's organizations only.
    """
    rank = F.row_number().over(
        Window.partitionBy("anio", "trimestre")
        .orderBy(F.col("monto_cobrado").desc_nulls_last(), F.col("organizacion_id")))
    ranked = revenue.select("anio", "trimestre", rank.alias("rango"), "organizacion_id",
                            "nombre_org", "monto_cobrado")
    return ranked.where(F.col("rango") <= k).select(
        "anio", "trimestre", F.col("rango").cast("int").alias("rango"),
        "organizacion_id", "nombre_org", "monto_cobrado")


def quarter_over_quarter(revenue: DataFrame) -> DataFrame:
    """Each organization's collections per calendar quarter against the previous one.

    Every quarter between an organization's first and last is listed, with 0 where
    nothing was collected.
    """
    present = revenue.select("organizacion_id",
                             dates.quarter_index("anio", "trimestre").alias("q"),
                             "monto_cobrado")
    spans = present.groupBy("organizacion_id").agg(F.min("q").alias("q0"),
                                                   F.max("q").alias("q1"))
    grid = spans.select("organizacion_id",
                        F.explode(F.sequence("q0", "q1")).alias("q"))
    filled = grid.join(present, ["organizacion_id", "q"], "left").select(
        "organizacion_id", "q",
        F.coalesce("monto_cobrado", F.lit(0).cast(MONEY_SUM)).alias("monto_cobrado"))
    prev = F.lag("monto_cobrado").over(Window.partitionBy("organizacion_id").orderBy("q"))
    with_prev = filled.select("*", prev.alias("anterior"))
    cambio = (F.col("monto_cobrado") - F.col("anterior")).cast(MONEY_SUM)
    return with_prev.select(
        "organizacion_id",
        F.floor((F.col("q") - 1) / 4).cast("int").alias("anio"),
        ((F.col("q") - 1) % 4 + 1).cast("int").alias("trimestre"),
        "monto_cobrado", "anterior", cambio.alias("cambio"),
        _ratio(cambio, F.col("anterior")).alias("variacion"))


def collections_rollup(payments: DataFrame) -> DataFrame:
    """Month rows with quarter, year and grand-total subtotals over dated payments.

    Months are aggregated first; the rollup then expands only those few rows.
    """
    dated = payments.where(F.col("fecha_pago").isNotNull())
    months = (dated.groupBy(dates.year("fecha_pago").alias("anio"),
                            dates.quarter("fecha_pago").alias("trimestre"),
                            F.month("fecha_pago").cast("int").alias("mes"))
              .agg(F.sum("monto_intentado").alias("i"), F.sum("monto_pagado").alias("p"),
                   F.count(F.lit(1)).alias("n")))
    level = F.grouping_id("anio", "trimestre", "mes")
    rolled = (months.rollup("anio", "trimestre", "mes")
              .agg(F.sum("i").cast(MONEY_SUM).alias("intentado"),
                   F.sum("p").cast(MONEY_SUM).alias("pagado"),
                   F.sum("n").cast("long").alias("filas"), level.alias("g")))
    nivel = (F.when(F.col("g") == 0, "mes").when(F.col("g") == 1, "trimestre")
             .when(F.col("g") == 3, "anio").otherwise("total"))
    return rolled.select(nivel.alias("nivel"), "anio", "trimestre", "mes", "intentado",
                         "pagado", "filas")


def _quarter_of(date: str):
    return [dates.year(date).alias("anio"), dates.quarter(date).alias("trimestre")]


def cohort_retention(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of each start-quarter cohort paying successfully n quarters later.

    Offsets run to the last quarter holding any dated payment, with 0 where no
    member of the cohort paid.
    """
    dated = payments.where(F.col("fecha_pago").isNotNull())
    last_q = dated.agg(F.max(dates.date_quarter_index("fecha_pago"))).first()[0]
    cohorts = (subscriptions.where(F.col("fecha_inicio").isNotNull()
                                   & F.col("subscription_id").isNotNull())
               .groupBy("subscription_id")
               .agg(dates.date_quarter_index(F.min("fecha_inicio")).alias("cq")))
    if last_q is None:
        cohorts = cohorts.where(F.lit(False))
        last_q = 0
    sizes = cohorts.groupBy("cq").agg(F.count(F.lit(1)).alias("tamano"))
    active = (dated.where(F.col("estado_pago") == "OK")
              .select("subscription_id",
                      dates.date_quarter_index("fecha_pago").alias("pq"))
              .distinct())
    hits = (active.join(cohorts, "subscription_id")
            .where(F.col("pq") >= F.col("cq"))
            .groupBy("cq", (F.col("pq") - F.col("cq")).alias("desfase"))
            .agg(F.count(F.lit(1)).alias("activas")))
    grid = sizes.where(F.col("cq") <= last_q).select(
        "cq", "tamano",
        F.explode(F.sequence(F.lit(0), F.lit(last_q) - F.col("cq"))).alias("desfase"))
    out = grid.join(hits, ["cq", "desfase"], "left")
    activas = F.coalesce("activas", F.lit(0)).cast("long")
    return out.select(
        F.floor((F.col("cq") - 1) / 4).cast("int").alias("cohorte_anio"),
        ((F.col("cq") - 1) % 4 + 1).cast("int").alias("cohorte_trimestre"),
        F.col("desfase").cast("int").alias("desfase"), "tamano",
        activas.alias("activas"), (activas / F.col("tamano")).alias("tasa"))


def member_lifetime_value(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """Per member: subscriptions paid for, amount collected successfully, months with
    a successful charge and the first and last payment dates.

    Payments are reduced per (subscription, month) before meeting subscriptions,
    so a subscription holding many payments adds only a few rows to the join.
    """
    rows = payments.where(F.col("fecha_pago").isNotNull()).distinct()
    ok = F.col("estado_pago") == "OK"
    per_month = (rows.groupBy("subscription_id",
                              dates.month_start("fecha_pago").alias("mes"))
                 .agg(F.sum(F.when(ok, F.col("monto_pagado"))).alias("ok_pagado"),
                      F.max(ok).alias("con_ok"),
                      F.min("fecha_pago").alias("primero"),
                      F.max("fecha_pago").alias("ultimo")))
    members = (subscriptions.where(F.col("socio_id").isNotNull()
                                   & F.col("subscription_id").isNotNull())
               .select("subscription_id", "socio_id").distinct())
    joined = per_month.join(members, "subscription_id")
    return (joined.groupBy("socio_id")
            .agg(F.count_distinct("subscription_id").alias("suscripciones"),
                 F.coalesce(F.sum("ok_pagado"), F.lit(0)).cast(MONEY_SUM).alias("pagado_ok"),
                 F.count_distinct(F.when(F.col("con_ok"), F.col("mes"))).alias("meses_con_pago"),
                 F.min("primero").alias("primer_pago"),
                 F.max("ultimo").alias("ultimo_pago")))


def comuna_keys(socios: DataFrame) -> DataFrame:
    """One municipality key per member id: the smallest canonical spelling of its rows.

    Each distinct spelling is made canonical once, and members look theirs up.
    """
    spellings = socios.select("comuna").distinct().select("comuna", canonical_text("comuna").alias("clave"))
    return (socios.where(F.col("socio_id").isNotNull()).select("socio_id", "comuna").join(spellings, "comuna", "left")
            .groupBy("socio_id").agg(F.min("clave").alias("comuna")))


def revenue_by_comuna(socios: DataFrame, subscriptions: DataFrame,
                      payments: DataFrame) -> DataFrame:
    """Members paying and amount paid per unified municipality and year."""
    per_sub = (payments.where(F.col("fecha_pago").isNotNull()
                              & F.col("subscription_id").isNotNull())
               .groupBy("subscription_id", dates.year("fecha_pago").alias("anio"))
               .agg(F.sum("monto_pagado").alias("pagado")))
    pairs = (subscriptions.where(F.col("socio_id").isNotNull())
             .select("subscription_id", "socio_id").distinct())
    joined = per_sub.join(pairs, "subscription_id").join(comuna_keys(socios), "socio_id")
    return (joined.groupBy("comuna", "anio")
            .agg(F.count_distinct("socio_id").alias("miembros"),
                 F.sum("pagado").cast(MONEY_SUM).alias("pagado")))


def approx_distinct_payers(subscriptions: DataFrame, payments: DataFrame,
                           rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying members per organization and quarter.

    A HyperLogLog++ sketch per group (relative standard deviation ``rsd``) keeps
    the aggregation buffer fixed in size, however many members a group holds.
    """
    paid = (payments.where((F.col("estado_pago") == "OK") & F.col("fecha_pago").isNotNull())
            .select("subscription_id", *_quarter_of("fecha_pago")).distinct())
    subs = (subscriptions.where(F.col("socio_id").isNotNull())
            .select("subscription_id", "organizacion_id", "socio_id").distinct())
    return (paid.join(subs, "subscription_id")
            .groupBy("organizacion_id", "anio", "trimestre")
            .agg(F.approx_count_distinct("socio_id", rsd).cast("long").alias("socios_aprox")))


def _top_k_sum(values: DataFrame, groups: list[str], key: str, k: int,
               salts: int) -> DataFrame:
    """Sum of the ``k`` largest ``x`` per group, exact, without one task per group.

    Rows are spread over ``salts`` buckets by a hash of ``key``; each bucket keeps
    its own ``k`` largest, and the group's ``k`` largest are among those. The
    second window therefore sees at most ``salts * k`` rows per group.
    """
    salt = F.pmod(F.xxhash64(key), F.lit(salts)).alias("salt")
    first = F.row_number().over(
        Window.partitionBy(*groups, "salt").orderBy(F.col("x").desc()))
    kept = (values.select(*groups, "x", salt)
            .select(*groups, "x", first.alias("r")).where(F.col("r") <= k))
    final = F.row_number().over(Window.partitionBy(*groups).orderBy(F.col("x").desc()))
    return (kept.select(*groups, "x", final.alias("r")).where(F.col("r") <= k)
            .groupBy(*groups).agg(F.sum("x").alias("top")))


def _concentration(values: DataFrame, key: str, k: int, salts: int,
                   plural: str) -> DataFrame:
    """Per quarter: total, holders, share of the top ``k`` and Herfindahl index."""
    quarter = ["anio", "trimestre"]
    x2 = F.col("x").cast("double") * F.col("x").cast("double")
    totals = (values.groupBy(*quarter)
              .agg(F.sum("x").cast(MONEY_SUM).alias("total"),
                   F.count(F.lit(1)).alias("n"), F.sum(x2).alias("sq")))
    top = _top_k_sum(values, quarter, key, k, salts)
    total = F.col("total").cast("double")
    return totals.join(top, quarter).select(
        *quarter,
        F.col("total").alias(f"cobrado_{plural}"),
        F.col("n").cast("long").alias(plural),
        _ratio(F.col("top"), F.col("total")).alias(f"cuota_top_{plural}"),
        F.when(total != 0, F.col("sq") / (total * total)).alias(f"hhi_{plural}"))


def organization_concentration(subscriptions: DataFrame, payments: DataFrame,
                               top_orgs: int = 5, top_members: int = 10,
                               salts: int = 64) -> DataFrame:
    """How concentrated each quarter's collections are, by organization and member.

    Successful, distinct charges with a date are summed per subscription and
    quarter, then per organization and per member (NULL amounts as 0). Per
    quarter and side: the total, the number of holders, the share of the top
    ``top_orgs`` organizations or ``top_members`` members, and the
    Herfindahl-Hirschman index (sum of squared shares). A subscription staged
    with two organizations or members counts for each.
    """
    quarter = ["anio", "trimestre"]
    per_sub = (payments.where((F.col("estado_pago") == "OK")
                              & F.col("fecha_pago").isNotNull()
                              & F.col("subscription_id").isNotNull())
               .distinct()
               .groupBy("subscription_id", *_quarter_of("fecha_pago"))
               .agg(F.coalesce(F.sum("monto_pagado"), F.lit(0).cast("decimal(14,2)"))
                    .alias("x")))

    def per_holder(column: str, alias: str) -> DataFrame:
        pairs = (subscriptions.where(F.col("subscription_id").isNotNull()
                                     & F.col(column).isNotNull())
                 .select("subscription_id", F.col(column).alias(alias)).distinct())
        return (per_sub.join(pairs, "subscription_id")
                .groupBy(*quarter, alias).agg(F.sum("x").alias("x")))

    orgs = _concentration(per_holder("organizacion_id", "organizacion"), "organizacion",
                          top_orgs, salts, "organizaciones")
    members = _concentration(per_holder("socio_id", "socio"), "socio", top_members, salts,
                             "socios")
    return orgs.join(members, quarter, "full").select(
        F.col("anio").cast("int"), F.col("trimestre").cast("int"),
        "cobrado_organizaciones", "organizaciones", "cuota_top_organizaciones",
        "hhi_organizaciones", "cobrado_socios", "socios", "cuota_top_socios", "hhi_socios")


#: Days of one period of a survival curve.
PERIOD_DAYS = 30


def subscription_survival(subscriptions: DataFrame, captadores: DataFrame, until: dt.date) -> DataFrame:
    """Kaplan-Meier survival of subscriptions per recruitment channel, by periods of 30 days.

    A subscription is watched from its start to its end, or to ``until`` while it is live.
    Live ones leave the risk set when they were last seen, so they count for as long as
    they are known to have lasted and aren't taken for losses. Rows are counted per channel
    and period first: what follows is bounded by the calendar, however many there are.
    """
    day = F.lit(until)
    taken = subscriptions.select("subscription_id", "captador_id", "fecha_inicio", "fecha_fin").where(
        (F.col("fecha_inicio") <= day) & (F.col("fecha_fin").isNull() | (F.col("fecha_fin") >= F.col("fecha_inicio")))).distinct()
    ended = F.coalesce(F.col("fecha_fin") <= day, F.lit(False))
    last = F.when(ended, F.col("fecha_fin")).otherwise(day)
    channels = captadores.select("captador_id", F.lower(F.trim("canal")).alias("canal"))
    counts = (taken.select("captador_id", F.floor(F.datediff(last, "fecha_inicio") / PERIOD_DAYS).cast("int").alias("ultimo"),
                           ended.cast("int").alias("fin"))
              .join(channels, "captador_id", "left")
              .groupBy("canal", "ultimo").agg(F.count("*").alias("n"), F.sum("fin").alias("fines")))
    periods = counts.groupBy("canal").agg(F.max("ultimo").alias("hasta")).select(
        "canal", F.explode(F.sequence(F.lit(0), "hasta")).alias("periodo"))
    filled = periods.alias("p").join(counts.alias("c"), F.col("p.canal").eqNullSafe(F.col("c.canal"))
                                     & (F.col("periodo") == F.col("ultimo")), "left")
    risk = filled.select("p.canal", "periodo", F.sum(F.coalesce("n", F.lit(0))).over(
        Window.partitionBy("p.canal").orderBy(F.desc("periodo"))).alias("en_riesgo"), F.coalesce("fines", F.lit(0)).alias("bajas"))
    so_far = Window.partitionBy("canal").orderBy("periodo")
    return risk.select("canal", "periodo", "en_riesgo", "bajas",
                       F.product(1 - F.col("bajas") / F.col("en_riesgo")).over(so_far).alias("supervivencia"))
