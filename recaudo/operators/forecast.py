"""Forecasts of each organization's collections, proven on past quarters.

A forecast is the mean of an organization's last quarters, carried on at the rate at
which collections as a whole have been growing. How many quarters to average is chosen
for each forecast anew: the number that would have been best in all quarters before it.
Nothing dated in or after a quarter plays a part in its forecast. Sums are taken over
decimals, so equal inputs give equal forecasts however the rows are spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recaudo.functions import dates

#: Numbers of quarters that a mean may be taken over.
SPANS = range(1, 9)
#: Quarters from which growth is measured: a year against the year before.
YEAR = 4
#: The mean taken while no forecast can be compared with what came of it.
FIRST_SPAN = 4
EXACT = "decimal(38,4)"


def quarterly_collections(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """``organizacion_id``, ``q`` (quarters counted from year 0) and ``real``, the sum of successful
    distinct payments. Payments are added up per subscription before they meet it."""
    paid = (payments.where((F.col("estado_pago") == "OK") & F.col("fecha_pago").isNotNull()).distinct()
            .groupBy("subscription_id", dates.date_quarter_index("fecha_pago").alias("q"))
            .agg(F.sum("monto_pagado").alias("pagado")))
    owners = subscriptions.select("subscription_id", "organizacion_id").dropna().distinct()
    return paid.join(owners, "subscription_id").groupBy("organizacion_id", "q").agg(
        F.coalesce(F.sum("pagado"), F.lit(0)).cast("decimal(24,2)").alias("real"))


def forecast_collections(collections: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Forecast the quarters from ``first`` to ``last`` for each organization with collections
    before ``first``. ``last`` is the coming quarter: its ``real`` is NULL.

    ``collections`` is a row per organization and quarter, so all windows here are as long
    as the calendar.
    """
    begin, end = (year * 4 + quarter for year, quarter in (first, last))
    start = collections.agg(F.min("q")).first()[0] or end
    calendar = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("q")
    quarters = collections.sparkSession.range(1).select(calendar)
    known = collections.groupBy("organizacion_id").agg(F.min("q").alias("since"))
    grid = known.select("*", calendar).join(collections, ["organizacion_id", "q"], "left").select(
        "organizacion_id", "since", "q", F.coalesce("real", F.lit(0)).cast("decimal(24,2)").alias("real"))

    in_order = Window.orderBy("q")
    recent, before = in_order.rowsBetween(-YEAR, -1), in_order.rowsBetween(-2 * YEAR, -YEAR - 1)
    totals = grid.groupBy("q").agg(F.sum("real").alias("total")).select(
        "q", F.sum("total").over(recent).alias("recent"), F.sum("total").over(before).alias("before"),
        F.count("*").over(before).alias("quarters"))
    growth = totals.select("q", F.when((F.col("quarters") == YEAR) & (F.col("recent") > 0) & (F.col("before") > 0), F.pow(
        F.col("recent").cast("double") / F.col("before").cast("double"), F.lit(1 / YEAR))).otherwise(1.0).alias("growth"))

    own = Window.partitionBy("organizacion_id").orderBy("q")
    averaged = grid.withColumn("means", F.array(*[F.struct(F.lit(n).alias("span"), F.try_divide(
        F.sum("real").over(own.rowsBetween(-n, -1)).cast("double"), F.count("*").over(own.rowsBetween(-n, -1))).alias("mean"))
        for n in SPANS]))
    tried = averaged.select("organizacion_id", "since", "q", "real", F.inline("means")).join(F.broadcast(growth), "q").withColumn(
        "pronostico", F.greatest(F.coalesce(F.col("mean") * F.pow("growth", (F.col("span") + 1) / 2), F.lit(0.0)), F.lit(0.0)))

    missed = tried.where(F.col("q") < end).groupBy("q", "span").agg(
        F.sum(F.abs(F.col("real").cast("double") - F.col("pronostico")).cast(EXACT)).alias("missed"))
    so_far = Window.partitionBy("span").orderBy("q")
    past = missed.select((F.col("q") + 1).alias("q"), "span", F.sum("missed").over(so_far).alias("missed"))
    chosen = quarters.join(past, "q", "left").groupBy("q").agg(
        F.coalesce(F.min(F.struct("missed", "span"))["span"], F.lit(FIRST_SPAN)).alias("span"))
    return (tried.join(F.broadcast(chosen), ["q", "span"])
            .where(F.col("q").between(begin, end) & (F.col("since") < begin))
            .select("organizacion_id", ((F.col("q") - 1) / 4).cast("int").alias("anio"), ((F.col("q") - 1) % 4 + 1).cast("int").alias("trimestre"),
                    F.when(F.col("q") < end, F.col("real")).alias("real"), "pronostico"))


def forecast_errors(forecast: DataFrame, collections: DataFrame) -> DataFrame:
    """Two sums over all quarters whose outcome is known: how far the forecasts were off
    (``error_pronostico``), and how far the quarter before would have been (``error_anterior``)."""
    before = collections.select("organizacion_id", (F.col("q") + 1).alias("q"), F.col("real").alias("anterior"))
    rows = forecast.where("real is not null").withColumn("q", dates.quarter_index("anio", "trimestre"))

    def off(guess):
        return F.sum(F.abs(F.col("real").cast("double") - guess).cast(EXACT)).cast("double")

    return rows.join(before, ["organizacion_id", "q"], "left").agg(
        off(F.col("pronostico")).alias("error_pronostico"),
        off(F.coalesce("anterior", F.lit(0)).cast("double")).alias("error_anterior"))
