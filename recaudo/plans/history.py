"""Type-2 member history kept from quarterly full member extracts.

Cuts are merged one at a time, oldest first. Current versions are one table, which each
cut replaces. The versions that a cut closes are written once, as a table of their own,
and never again: the cost of a cut follows the number of members, not the length of
their history. All parts of a cut are published together, with its date and the highest
key given so far, so a restarted job resumes after the last merged cut, one that comes
again changes nothing, and one older than a merged cut is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.operators.members import merge_member_cut, snapshot_cuts
from recaudo.plans.erasure import without_erased
from recaudo.plans.store import TableStore

HISTORY_TABLE = "dim_socio_historia"
VERSION_SCHEMA = ("socio_key long, socio_id_origen long, rut_hash string, genero string, edad int, comuna string, "
                  "fecha_ingreso date, estado string, fecha_inicio_vigencia date, fecha_fin_vigencia date, is_current boolean")


def apply_cuts(spark: SparkSession, store: TableStore, snapshots: DataFrame,
               table: str = HISTORY_TABLE) -> DataFrame:
    """Merge every cut of ``snapshots`` into ``table`` in date order; return all versions.

    Exact repeat rows of a cut are dropped first, leaving one row per member. Cuts
    merged before are skipped. A new cut older than those raises ``ValueError`` before
    anything is written: what it says has been overtaken. Members erased from the store
    come in without their personal data.
    """
    applied = f"{table}_cortes"
    merged = dict(map(tuple, store.read(applied).collect())) if store.exists(applied) else {}
    waiting = [cut for cut in snapshot_cuts(snapshots) if cut not in merged]
    if merged and waiting and waiting[0] < max(merged):
        raise ValueError(f"the cut of {waiting[0]} is older than the merged cut of {max(merged)}")
    snapshots = without_erased(store, snapshots)
    for cut_date in waiting:
        current = store.read(table) if merged else spark.createDataFrame([], VERSION_SCHEMA)
        cut = (snapshots.where(F.col("fecha_corte") == F.lit(cut_date))
               .drop("fecha_corte").distinct())
        last = max(merged.values(), default=0)
        open_rows, closed_rows = merge_member_cut(current, cut, cut_date, last + 1)
        paths = {table: store.write_version(table, open_rows),
                 f"{table}/{cut_date}": store.write_version(f"{table}_cerradas", closed_rows)}
        highest = spark.read.parquet(paths[table]).agg(F.max("socio_key")).first()[0]
        merged[cut_date] = max(last, highest or 0)
        paths[applied] = store.write_version(applied, spark.createDataFrame(
            sorted(merged.items()), "fecha_corte date, ultima_clave long"))
        store.publish(paths)
    return read_history(store, table)


def read_history(store: TableStore, table: str = HISTORY_TABLE) -> DataFrame:
    """All versions of all members, current and closed."""
    paths = [path for name, path in store.current().items() if name == table or name.startswith(f"{table}/")]
    if not paths:
        return store.spark.createDataFrame([], VERSION_SCHEMA)
    return store.spark.read.schema(VERSION_SCHEMA).parquet(*sorted(paths))


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def attach_current_member(subscriptions: DataFrame, history: DataFrame) -> DataFrame:
    """Each subscription row with the current version of its member; subscriptions
    whose member is NULL or unknown give no row."""
    current = current_versions(history).select(
        F.col("socio_id_origen").alias("socio_id"), "comuna", "estado",
        "fecha_inicio_vigencia")
    return (subscriptions.select("subscription_id", "socio_id")
            .join(current, "socio_id")
            .select("subscription_id", "socio_id", "comuna", "estado",
                    "fecha_inicio_vigencia"))
