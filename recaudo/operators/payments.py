"""Per-subscription charge histories: missed monthly charges and failure streaks.

Subscription 1-style hot keys (one subscription holding a large share of all
charges) must not land in one task, so neither report windows over a whole
subscription's payments:

* missed months compare a month calendar with the distinct charged months, both
  reduced map-side before the shuffle;
* failure streaks are computed per (subscription, charge date) chunk first, then
  chunk summaries are chained per subscription. A subscription has at most one
  chunk per calendar day, so the second window is bounded by the date range,
  not by the number of charges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Month range of the calendar: charges start in 2019 and open subscriptions are
# followed up to the last month of 2025.
FIRST_MONTH = dt.date(2019, 1, 1)
LAST_MONTH = dt.date(2025, 12, 1)


def missed_monthly_charges(subscriptions: DataFrame, payments: DataFrame,
                           first_month: dt.date = FIRST_MONTH,
                           last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Months of a live subscription without any charge attempt.

    A subscription's months run from the month of ``fecha_inicio`` to the month
    of ``fecha_fin`` (``last_month`` while open), never before ``first_month``.
    Subscriptions without a start, or ending before they start, are skipped. A
    charge of any status counts as an attempt.
    """
    spans = (subscriptions
             .where(F.col("subscription_id").isNotNull()
                    & F.col("fecha_inicio").isNotNull()
                    & (F.col("fecha_fin").isNull()
                       | (F.col("fecha_fin") >= F.col("fecha_inicio"))))
             .select("subscription_id",
                     F.greatest(F.trunc("fecha_inicio", "month"), F.lit(first_month))
                     .alias("desde"),
                     F.trunc(F.coalesce("fecha_fin", F.lit(last_month)), "month")
                     .alias("hasta"))
             .distinct())
    months = spans.where(F.col("desde") <= F.col("hasta")).select(
        "subscription_id",
        F.explode(F.sequence("desde", "hasta", F.expr("INTERVAL 1 MONTH"))).alias("mes"))
    charged = (payments.where(F.col("subscription_id").isNotNull()
                              & F.col("fecha_pago").isNotNull())
               .select("subscription_id", F.trunc("fecha_pago", "month").alias("mes"))
               .distinct())
    return (months.distinct()
            .join(charged, ["subscription_id", "mes"], "left_anti")
            .select(F.col("subscription_id").cast("long"), "mes"))


def _chunk_summaries(payments: DataFrame) -> DataFrame:
    """Failure-run summary of each (subscription, charge date) chunk.

    Per chunk: rows ``n``, successes ``oks``, failures before the first success
    ``pre``, failures after the last success ``suf`` and the longest failure run
    inside the chunk ``best``. Without a success, ``pre = suf = best = n``.
    """
    rows = (payments.where(F.col("subscription_id").isNotNull()
                           & F.col("fecha_pago").isNotNull())
            .distinct()
            .select("subscription_id", "fecha_pago", "payment_id", "estado_pago",
                    (F.col("estado_pago").eqNullSafe("OK")).cast("int").alias("ok")))
    in_chunk = Window.partitionBy("subscription_id", "fecha_pago").orderBy(
        F.col("payment_id").asc_nulls_first(), F.col("estado_pago").asc_nulls_first())
    # g counts successes up to each row: failures sharing g form one run.
    rows = rows.withColumn("g", F.sum("ok").over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = (rows.groupBy("subscription_id", "fecha_pago", "g")
            .agg(F.count_if(F.col("ok") == 0).alias("f")))
    return (runs.groupBy("subscription_id", "fecha_pago")
            .agg(F.max("g").alias("oks"),
                 F.sum("f").alias("fails"),
                 F.coalesce(F.sum(F.when(F.col("g") == 0, F.col("f"))), F.lit(0))
                 .alias("pre"),
                 F.max_by("f", "g").alias("suf"),
                 F.max("f").alias("best"))
            .select("subscription_id", "fecha_pago", "oks",
                    (F.col("fails") + F.col("oks")).alias("n"), "pre", "suf", "best"))


def failed_payment_streaks(payments: DataFrame) -> DataFrame:
    """Longest and current run of consecutive failed charges per subscription.

    Distinct payment rows with a subscription and a date are ordered by date,
    payment id and status (NULL first); a row fails unless its status is exactly
    ``'OK'``. ``racha_actual`` is the run ending at the last row, 0 when that row
    succeeds; ``ultimo_ok`` is the date of the latest success.
    """
    chunks = _chunk_summaries(payments)
    by_date = Window.partitionBy("subscription_id").orderBy("fecha_pago")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    has_ok = F.col("oks") > 0
    # Segment: successful chunks seen strictly before. A failure run entering a
    # chunk starts at the suffix of the last successful chunk and goes through
    # every all-failing chunk since.
    chained = chunks.select(
        "*",
        F.coalesce(F.sum(has_ok.cast("int")).over(before), F.lit(0)).alias("seg"),
        F.coalesce(F.last(F.when(has_ok, F.col("suf")), ignorenulls=True).over(before),
                   F.lit(0)).alias("base"))
    in_segment = (Window.partitionBy("subscription_id", "seg").orderBy("fecha_pago")
                  .rowsBetween(Window.unboundedPreceding, -1))
    chained = chained.withColumn(
        "carry", F.col("base") + F.coalesce(F.sum("n").over(in_segment), F.lit(0)))
    chained = chained.select(
        "subscription_id", "fecha_pago", "n", "oks",
        F.greatest("best", F.col("carry") + F.col("pre")).alias("longest"),
        F.when(has_ok, F.col("suf")).otherwise(F.col("carry") + F.col("n")).alias("ending"))
    return (chained.groupBy("subscription_id")
            .agg(F.sum("n").cast("long").alias("intentos"),
                 F.max("longest").cast("long").alias("racha_maxima"),
                 F.max_by("ending", "fecha_pago").cast("long").alias("racha_actual"),
                 F.max(F.when(F.col("oks") > 0, F.col("fecha_pago"))).alias("ultimo_ok"))
            .select(F.col("subscription_id").cast("long"), "intentos", "racha_maxima",
                    "racha_actual", "ultimo_ok"))


def payment_retry_outcomes(payments: DataFrame) -> DataFrame:
    """Per subscription and month with a failed charge: retries and recovery.

    Distinct payment rows with a subscription and a date count; a charge fails
    unless its status is exactly ``'OK'``. ``primer_fallo`` is the month's first
    day with a failure; a retry is any charge dated later in the same month.
    ``fecha_recuperacion`` is the first later day with a success, NULL when the
    month never recovered.

    Charges are first reduced per (subscription, day) map-side, so the window
    that finds the first failure holds at most one row per day of the month
    however many charges a subscription has.
    """
    ok = F.col("estado_pago").eqNullSafe("OK")
    days = (payments.where(F.col("subscription_id").isNotNull()
                           & F.col("fecha_pago").isNotNull())
            .distinct()
            .groupBy("subscription_id", "fecha_pago")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("n_ok")))
    days = days.withColumn("mes", F.trunc("fecha_pago", "month"))
    month = Window.partitionBy("subscription_id", "mes")
    first_fail = F.min(F.when(F.col("n") > F.col("n_ok"), F.col("fecha_pago"))).over(month)
    days = days.withColumn("primer_fallo", first_fail).where(F.col("primer_fallo").isNotNull())
    later = F.col("fecha_pago") > F.col("primer_fallo")
    out = (days.groupBy("subscription_id", "mes", "primer_fallo")
           .agg(F.sum("n").alias("intentos"),
                F.sum(F.col("n") - F.col("n_ok")).alias("fallidos"),
                F.coalesce(F.sum(F.when(later, F.col("n"))), F.lit(0)).alias("reintentos"),
                F.coalesce(F.sum(F.when(later, F.col("n_ok"))), F.lit(0)).alias("reintentos_ok"),
                F.min(F.when(later & (F.col("n_ok") > 0), F.col("fecha_pago")))
                .alias("fecha_recuperacion")))
    return out.select(
        F.col("subscription_id").cast("long"), "mes",
        F.col("intentos").cast("long"), F.col("fallidos").cast("long"), "primer_fallo",
        F.col("reintentos").cast("long"), F.col("reintentos_ok").cast("long"),
        F.col("fecha_recuperacion").isNotNull().alias("recuperado"), "fecha_recuperacion",
        F.datediff("fecha_recuperacion", "primer_fallo").alias("dias_hasta_recuperar"))


def double_charges(payments: DataFrame) -> DataFrame:
    """Months in which a subscription was charged successfully more than once.

    A payment staged several times is one charge, worth its greatest amount. Reversals
    and free charges are left out. ``exceso`` is all but the greatest charge of the month.
    """
    month = F.trunc("fecha_pago", "month").alias("mes")
    charges = (payments.where((F.col("estado_pago") == "OK") & (F.col("monto_pagado") > 0)
                              & F.col("subscription_id").isNotNull() & F.col("fecha_pago").isNotNull())
               .groupBy("subscription_id", month, "payment_id").agg(F.max("monto_pagado").alias("pagado")))
    months = charges.groupBy("subscription_id", "mes").agg(
        F.count("*").alias("cobros"), F.sum("pagado").cast("decimal(24,2)").alias("pagado"),
        F.max("pagado").alias("mayor"), F.array_sort(F.collect_list("payment_id")).alias("payment_ids"))
    return months.where("cobros > 1").select(
        "subscription_id", "mes", "cobros", "pagado",
        (F.col("pagado") - F.col("mayor")).cast("decimal(24,2)").alias("exceso"), "payment_ids")
