"""One person per member, however many member ids and tax-id spellings it has.

Ids that share a valid tax id are linked, and people are the connected parts of these
links: if two ids share one tax id and one of them shares another with a third, all
three are one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.operators.members import rut_validation
from recaudo.plans.components import components
from recaudo.plans.store import TableStore

PERSON_TABLE = "socio_persona"


def merge_members(store: TableStore, members: DataFrame) -> DataFrame:
    """Publish and return the map from each ``socio_id`` to its ``persona_id``, the smallest id
    of that person. ``members`` holds ``socio_id`` and ``rut``, any number of rows per member.

    All ids that share a tax id are linked to the smallest of them, so a tax id that very
    many share costs a link for each and not one for each pair.
    """
    valid = rut_validation(members).where("estado_rut = 'valido'").select("socio_id", "rut_canonico").distinct()
    first = valid.groupBy("rut_canonico").agg(F.min("socio_id").alias("b"))
    linked = components(valid.join(first, "rut_canonico").select(F.col("socio_id").alias("a"), "b"))
    people = members.select("socio_id").distinct().join(linked, F.col("socio_id") == F.col("node"), "left").select(
        "socio_id", F.coalesce("root", "socio_id").alias("persona_id"))
    store.replace(PERSON_TABLE, people)
    return store.read(PERSON_TABLE)


def giving_per_person(people: DataFrame, subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """Each person's member ids, number of subscriptions and sum of successful payments.

    A subscription staged under several ids of a person counts once for it. Exact repeats
    of a payment are dropped, and payments are added up per subscription before the join.
    """
    ids = people.groupBy("persona_id").agg(F.array_sort(F.collect_list("socio_id")).alias("socio_ids"))
    held = subscriptions.where(F.col("subscription_id").isNotNull()).select("socio_id", "subscription_id").join(
        people, "socio_id").select("persona_id", "subscription_id").distinct()
    paid = payments.where("estado_pago = 'OK'").distinct().groupBy("subscription_id").agg(F.sum("monto_pagado").alias("pagado"))
    giving = held.join(paid, "subscription_id", "left").groupBy("persona_id").agg(
        F.count("*").alias("suscripciones"), F.sum("pagado").alias("pagado_ok"))
    return ids.join(giving, "persona_id", "left").select(
        "persona_id", "socio_ids", F.coalesce("suscripciones", F.lit(0)).cast("long").alias("suscripciones"),
        F.coalesce("pagado_ok", F.lit(0)).cast("decimal(24,2)").alias("pagado_ok"))
