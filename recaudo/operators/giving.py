"""What members give: yearly certificates, and how giving moves from quarter to quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recaudo.functions import dates
from recaudo.operators.members import rut_validation

MONEY_SUM = "decimal(24,2)"

#: The parts of a change in collections, in the order in which they are reported.
MOVEMENTS = ["nuevo", "recuperado", "aumento", "disminucion", "perdido"]


def _only(low: str, high: str):
    """The value that a range spans if it is a single one."""
    return F.when(F.col(low) == F.col(high), F.col(low))


def donations(payments: DataFrame, subscriptions: DataFrame, socios: DataFrame,
              organizaciones: DataFrame) -> DataFrame:
    """Each successful, dated payment once, with the one tax id and the one organization behind it.

    Rows of the same ``payment_id`` are one donation, worth their greatest amount, in the year
    of their earliest date. A payment may lead to several subscriptions, a subscription to
    several members, and a member to several tax ids; ``motivo`` tells why a donation can't be
    certified: ``sin_rut``, ``varios_rut``, ``sin_organizacion`` or ``varias_organizaciones``. It is
    NULL if it can be, and only then are ``rut`` and ``organizacion_id`` set.

    Whether something leads to one value or to several shows in the smallest and greatest of
    them, so each step keeps a row per id and no side of a join multiplies the other.

    One subscription may hold a large share of all payments. They pass by its row in a hash
    table and are grouped only where they are spread by payment, so no task has to hold them all.
    """
    ruts = (rut_validation(socios).where("estado_rut = 'valido'").groupBy("socio_id")
            .agg(F.min("rut_canonico").alias("rut_a"), F.max("rut_canonico").alias("rut_b")))
    known = organizaciones.select("organizacion_id", F.col("organizacion_id").alias("org"))
    reached = (subscriptions.select("subscription_id", "socio_id", "organizacion_id").distinct()
               .join(ruts, "socio_id", "left").join(known, "organizacion_id", "left")
               .groupBy("subscription_id").agg(F.min("rut_a").alias("rut_a"), F.max("rut_b").alias("rut_b"),
                                               F.min("org").alias("org_a"), F.max("org").alias("org_b")))
    whole = (payments.where((F.col("estado_pago") == "OK") & F.col("fecha_pago").isNotNull())
             .select("payment_id", "subscription_id", "fecha_pago", "monto_pagado")
             .join(reached.hint("shuffle_hash"), "subscription_id", "left").repartition("payment_id").groupBy("payment_id")
             .agg(F.year(F.min("fecha_pago")).alias("anio"),
                  F.coalesce(F.max("monto_pagado"), F.lit(0)).cast("decimal(14,2)").alias("donado"),
                  F.min("rut_a").alias("rut_a"), F.max("rut_b").alias("rut_b"),
                  F.min("org_a").alias("org_a"), F.max("org_b").alias("org_b")))
    reason = (F.when(F.col("rut_a").isNull(), "sin_rut").when(F.col("rut_a") != F.col("rut_b"), "varios_rut")
              .when(F.col("org_a").isNull(), "sin_organizacion")
              .when(F.col("org_a") != F.col("org_b"), "varias_organizaciones"))
    return whole.withColumn("motivo", reason).select(
        "payment_id", "anio", "donado", F.when(F.col("motivo").isNull(), F.col("rut_a")).alias("rut"),
        F.when(F.col("motivo").isNull(), F.col("org_a")).alias("organizacion_id"), "motivo")


def donation_certificates(donated: DataFrame, organizaciones: DataFrame) -> DataFrame:
    """Number and sum of ``donations`` per tax id, organization and year.

    Donations that can't be certified share one row per year, without tax id and
    organization, so all rows together hold every donation.
    """
    names = organizaciones.select("organizacion_id", "nombre_org")
    totals = donated.groupBy("rut", "organizacion_id", "anio").agg(
        F.count("*").alias("donaciones"), F.sum("donado").cast(MONEY_SUM).alias("donado"))
    return totals.join(names, "organizacion_id", "left").select(
        "rut", "organizacion_id", "anio", "nombre_org", "donaciones", "donado")


def giving_movements(subscriptions: DataFrame, payments: DataFrame, last: tuple[int, int]) -> DataFrame:
    """Each organization's collections per quarter, from the quarter before (``apertura``) to this
    one (``cierre``), with what its members' changes add up to.

    A member's giving to an organization counts as new the first time ever (``nuevo``), as
    regained after a quarter or more without (``recuperado``), else as a rise or fall
    (``aumento``, ``disminucion``); the quarter after the last one with giving counts it as lost
    (``perdido``). A quarter whose reversals outweigh its payments counts as one without giving.
    Quarters run from an organization's first giving to ``last``, none skipped.

    Payments are added up per subscription and quarter before they meet their member, so the
    window over one member's giving is never longer than the calendar.
    """
    end = last[0] * 4 + last[1]
    paid = (payments.where((F.col("estado_pago") == "OK") & F.col("fecha_pago").isNotNull()).distinct()
            .groupBy("subscription_id", dates.date_quarter_index("fecha_pago").alias("q"))
            .agg(F.sum("monto_pagado").alias("dado")))
    held = subscriptions.select("subscription_id", "socio_id", "organizacion_id").dropna().distinct()
    given = (paid.where(F.col("q") <= end).join(held, "subscription_id").groupBy("organizacion_id", "socio_id", "q")
             .agg(F.sum("dado").cast(MONEY_SUM).alias("dado")).where("dado > 0"))

    own = Window.partitionBy("organizacion_id", "socio_id").orderBy("q")
    nothing = F.lit(0).cast(MONEY_SUM)
    steps = given.select("*", F.lag("q").over(own).alias("antes"), F.lead("q").over(own).alias("despues"),
                         F.lag("dado").over(own).alias("previo"))
    follows = F.col("antes") == F.col("q") - 1
    before = F.when(follows, F.col("previo")).otherwise(nothing)
    kind = (F.when(F.col("antes").isNull(), "nuevo").when(~follows, "recuperado")
            .when(F.col("dado") >= F.col("previo"), "aumento").otherwise("disminucion"))
    stops = F.col("despues").isNull() | (F.col("despues") > F.col("q") + 1)
    change = F.struct(F.col("q"), before.alias("apertura"), kind.alias("clase"), F.col("dado").alias("cierre"))
    loss = F.struct((F.col("q") + 1).alias("q"), F.col("dado").alias("apertura"), F.lit("perdido").alias("clase"),
                    nothing.alias("cierre"))
    moved = steps.select("organizacion_id", F.inline(F.array_compact(F.array(change, F.when(stops, loss)))))

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)

    sums = moved.where(F.col("q") <= end).groupBy("organizacion_id", "q").agg(
        total("apertura").alias("apertura"), total("cierre").alias("cierre"),
        *[total(F.when(F.col("clase") == name, F.col("cierre") - F.col("apertura"))).alias(name) for name in MOVEMENTS])
    calendar = given.groupBy("organizacion_id").agg(F.min("q").alias("desde")).select(
        "organizacion_id", F.explode(F.sequence("desde", F.lit(end))).alias("q"))
    return calendar.join(sums, ["organizacion_id", "q"], "left").select(
        "organizacion_id", dates.index_year("q").alias("anio"), dates.index_quarter("q").alias("trimestre"),
        *[F.coalesce(name, nothing).alias(name) for name in ["apertura", *MOVEMENTS, "cierre"]])
