"""The risk that a subscription which has been paying pays nothing in the coming quarter.

Subscriptions are grouped by how often they have paid, how long they have been known and
whether they had ended. A group's risk is the share of its members that paid nothing in
all quarters before the one to be scored; small groups lean towards the share of larger
ones. These are counts, so equal inputs give equal scores, and nothing dated in or after a
quarter plays a part in its scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recaudo.functions import dates

#: Quarters after its last payment in which a subscription is still scored.
RECENT = 4
#: Number of rows at which a group's own share weighs as much as that of the larger group.
LEAN = 20
#: Steps of the payment rate per payment a quarter, and the greatest step told apart.
RATE_STEPS, TOP_RATE = 6, 24
#: Quarters since the first payment are told apart in steps of three, up to this many.
LONGEST_AGE = 8
EXACT = "decimal(38,12)"


def payment_histories(subscriptions: DataFrame, payments: DataFrame, last: int) -> DataFrame:
    """A row per subscription and quarter, up to ``last``, that follows a payment by at most a year.

    ``sin_pago`` tells whether the quarter went without a successful payment, the other columns
    what was known before it: ``terminada``, whether the subscription had ended, and ``ritmo`` and
    ``edad``, its steps of payment rate and age.
    """
    paid = (payments.where((F.col("estado_pago") == "OK") & F.col("fecha_pago").isNotNull()
                           & F.col("subscription_id").isNotNull())
            .groupBy("subscription_id", dates.date_quarter_index("fecha_pago").alias("q"))
            .agg(F.count_distinct("payment_id").alias("pagos")).where(F.col("q") <= last))
    ends = subscriptions.groupBy("subscription_id").agg(dates.date_quarter_index(F.min("fecha_fin")).alias("fin"))
    quarters = paid.groupBy("subscription_id").agg(F.min("q").alias("desde"), F.max("q").alias("hasta")).select(
        "subscription_id", F.explode(F.sequence("desde", F.least(F.col("hasta") + RECENT, F.lit(last)))).alias("q"))
    own = Window.partitionBy("subscription_id").orderBy("q")
    so_far = own.rowsBetween(Window.unboundedPreceding, -1)
    rows = quarters.join(paid, ["subscription_id", "q"], "left").select(
        "subscription_id", "q", F.col("pagos").isNull().alias("sin_pago"),
        F.count("pagos").over(own.rowsBetween(-RECENT, -1)).alias("recientes"),
        F.sum("pagos").over(so_far).alias("pagos"), F.count("*").over(so_far).alias("trimestres"))
    return rows.where("recientes > 0").join(ends, "subscription_id", "left").select(
        "subscription_id", "q", "sin_pago", F.coalesce(F.col("fin") < F.col("q"), F.lit(False)).alias("terminada"),
        F.least(F.round(RATE_STEPS * F.col("pagos") / (F.col("trimestres") + RECENT)), F.lit(TOP_RATE)).cast("int").alias("ritmo"),
        F.floor(F.least("trimestres", F.lit(LONGEST_AGE)) / 3).cast("int").alias("edad"))


def lapse_risks(subscriptions: DataFrame, payments: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Score the quarters from ``first`` to ``last``; ``last`` is the coming one, whose ``sin_pago`` is NULL.

    Each subscription with a successful payment in the four quarters before has a row, also if
    it is missing from ``subscriptions``.
    """
    begin, end = (year * 4 + quarter for year, quarter in (first, last))
    rows = payment_histories(subscriptions, payments, end)
    group = ["terminada", "ritmo", "edad"]
    counts = rows.groupBy("q", *group).agg(F.count("*").alias("n"), F.count_if("sin_pago").alias("faltas"))

    def before(*keys):
        """Rows and lapses of all earlier quarters in the groups that share ``keys``."""
        earlier = Window.partitionBy(*keys).orderBy("q").rangeBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "faltas")]

    def leaning(counted, share):
        n, lapses = counted
        return (lapses + LEAN * share) / (n + LEAN)

    overall = leaning(before(F.lit(1)), F.lit(0.5))
    risks = counts.select("q", *group, leaning(before(*group), leaning(before("terminada"), overall)).alias("riesgo"))
    # A row per group and quarter: their number is bounded by the steps above and the calendar.
    return rows.where(F.col("q") >= begin).join(F.broadcast(risks), ["q", *group]).select(
        "subscription_id", dates.index_year("q").alias("anio"), dates.index_quarter("q").alias("trimestre"),
        F.when(F.col("q") < end, F.col("sin_pago")).alias("sin_pago"), "riesgo")


def risk_errors(risks: DataFrame) -> DataFrame:
    """Mean squared difference between score and outcome (``error_riesgo``), and what it would be if
    every row had the overall share of lapses (``error_promedio``), over the quarters that are past."""
    lapsed = F.col("sin_pago").cast("double")
    share = F.avg(lapsed)
    return risks.where("sin_pago is not null").agg(
        (F.sum(F.pow(F.col("riesgo") - lapsed, 2).cast(EXACT)).cast("double") / F.count("*")).alias("error_riesgo"),
        (share * (1 - share)).alias("error_promedio"))
