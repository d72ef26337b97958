"""Retention, churn and tenure of each subscription in the quarters it paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.functions import dates


def paid_quarters(payments: DataFrame) -> DataFrame:
    """Distinct (subscription_id, anio, trimestre) holding a dated payment.

    A map-side combined distinct: a subscription with a very large share of the
    payments leaves each task as a few rows, one per quarter.
    """
    return (payments.where(F.col("fecha_pago").isNotNull()
                           & F.col("subscription_id").isNotNull())
            .select("subscription_id", dates.year("fecha_pago").alias("anio"),
                    dates.quarter("fecha_pago").alias("trimestre"))
            .distinct())


def lifecycle_flags(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """Per staged subscription row and paid quarter: retained and churned flags from
    the end date (the stated status is not used)."""
    rows = paid_quarters(payments).join(
        subscriptions.select("subscription_id", "fecha_fin"), "subscription_id")
    q_start = dates.quarter_start("anio", "trimestre")
    q_end = dates.quarter_end("anio", "trimestre")
    fin = F.col("fecha_fin")
    return rows.select(
        "subscription_id", "anio", "trimestre", "fecha_fin",
        (fin.isNull() | (fin > q_end)).alias("retenida"),
        F.coalesce(fin.between(q_start, q_end), F.lit(False)).alias("baja"))


def tenure_quarters(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """Per staged subscription row and paid quarter: quarters since its start, the
    starting quarter counting 1; NULL without a start or before it."""
    rows = paid_quarters(payments).join(
        subscriptions.select("subscription_id", "fecha_inicio"), "subscription_id")
    tenure = (dates.quarter_index("anio", "trimestre")
              - dates.date_quarter_index("fecha_inicio") + 1)
    return rows.select("subscription_id", "fecha_inicio", "anio", "trimestre",
                       F.when(tenure >= 1, tenure).cast("int").alias("antiguedad"))
