"""Collections as they were known in the past, before later lines changed them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recaudo.functions import dates
from recaudo.sources import incoming

MONEY_SUM = "decimal(24,2)"


def _utc_day(moment: str) -> Column:
    """The UTC date of a point in time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def payment_versions(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of each payment, with the day from which it was known (``conocido_desde``) and
    the day from which another one replaced it (``conocido_hasta``, NULL while it stands).

    Staged payments are known from their payment date until the first valid incoming line of
    their id; those without a date are never known. A line replaces whatever was known before
    it. Of lines that arrive at the same time, only the one that wins becomes a version.
    """
    columns = incoming.PAYMENT_TEXT_COLUMNS
    valid = incoming.valid_lines(lines).where(F.col("payment_id").isNotNull())
    winner = F.max(F.struct("archivo", "linea", *[F.col(c).alias(f"v_{c}") for c in columns if c != "payment_id"]))
    arrived = valid.groupBy("payment_id", "extraido_en").agg(winner.alias("w")).select(
        "payment_id", "extraido_en", *[F.col(f"w.v_{c}").alias(c) for c in columns if c != "payment_id"])
    following = F.lead("extraido_en").over(Window.partitionBy("payment_id").orderBy("extraido_en"))
    received = arrived.withColumn("siguiente", following).select(
        *columns, _utc_day("extraido_en").alias("conocido_desde"), _utc_day("siguiente").alias("conocido_hasta"))
    replaced = valid.groupBy("payment_id").agg(F.min("extraido_en").alias("primera"))
    staged = payments.where(F.col("fecha_pago").isNotNull()).distinct().join(replaced, "payment_id", "left").select(
        *columns, F.col("fecha_pago").alias("conocido_desde"), _utc_day("primera").alias("conocido_hasta"))
    return staged.where("conocido_hasta is null or conocido_desde < conocido_hasta").unionByName(received)


def collections_at_month_ends(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each quarter's payments and collections as known at the month ends from ``first`` to ``last``.

    ``ajuste`` is the change since the month end before. A version adds to the cut at which it
    is first known and takes off from the one at which it no longer is, so versions are summed
    once, and only those few sums are carried on from cut to cut.
    """
    start = first.year * 12 + first.month
    cuts = last.year * 12 + last.month - start

    def cut(day: str) -> Column:
        """Number of the first month end on or after a day; earlier days count as the first."""
        return F.greatest(F.year(day) * 12 + F.month(day) - start, F.when(F.col(day).isNotNull(), 0))

    seen = versions.where(F.col("fecha_pago").isNotNull()).select(
        "payment_id", dates.year("fecha_pago").alias("anio"), dates.quarter("fecha_pago").alias("trimestre"),
        F.when(F.col("estado_pago") == "OK", F.col("monto_pagado")).alias("cobrado"),
        cut("conocido_desde").alias("desde"), cut("conocido_hasta").alias("hasta")).where("hasta is null or desde < hasta")
    # Rows of one payment that end together stand side by side: only the first of them counts it.
    together = Window.partitionBy("payment_id", "anio", "trimestre", "hasta").orderBy("desde")
    counted = seen.withColumn("pagos", (F.row_number().over(together) == 1).cast("long"))
    amount = F.coalesce("cobrado", F.lit(0)).cast(MONEY_SUM)
    change = F.array(F.struct(F.col("desde").alias("cut"), F.col("pagos"), amount.alias("cobrado")),
                     F.struct(F.col("hasta").alias("cut"), (-F.col("pagos")).alias("pagos"), (-amount).cast(MONEY_SUM).alias("cobrado")))
    changes = counted.select("anio", "trimestre", F.inline(change)).where(F.col("cut") <= cuts).groupBy(
        "anio", "trimestre", "cut").agg(F.sum("pagos").alias("pagos"), F.sum("cobrado").alias("cobrado"))
    known = changes.select("anio", "trimestre", "pagos", "cobrado", F.explode(F.sequence("cut", F.lit(cuts))).alias("cut")).groupBy(
        "anio", "trimestre", "cut").agg(F.sum("pagos").alias("pagos"), F.sum("cobrado").cast(MONEY_SUM).alias("cobrado"))
    before = F.lag("cobrado", 1).over(Window.partitionBy("anio", "trimestre").orderBy("cut"))
    return known.select(
        F.last_day(F.add_months(F.lit(first.replace(day=1)), F.col("cut"))).alias("corte"), "anio", "trimestre", "pagos", "cobrado",
        F.when(F.col("cut") > 0, F.col("cobrado") - F.coalesce(before, F.lit(0))).cast(MONEY_SUM).alias("ajuste"))
