"""Incremental jobs: merge a batch of incoming payment lines into staged payments
and refresh only the fact quarters the batch touches.

The merge is an upsert by ``payment_id``: the winning valid line of each id
(latest arrival, then greatest file name, then greatest line number) replaces
every staged row of that id; other rows stay as they are, repeats included, and so do
the files of all quarters that no changed payment was or is dated in.
Lines that fail validation are written to a quarantine folder with their file,
line and reason and change nothing. A re-delivered file has the same lines, so
merging it again gives the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from recaudo.operators import fact
from recaudo.plans import fact_store, payment_store
from recaudo.plans.audit import ERROR, OK, AuditEntry, AuditLog, now
from recaudo.plans.store import TableStore
from recaudo.sources import incoming
from recaudo.sources.staging import EXTRACT_ORDER

#: Quarters whose payments have changed since their part of the fact was written.
STALE_TABLE = "trimestres_pendientes"
STALE = "anio int, trimestre int"


def merge_incoming(store: TableStore, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Upsert valid ``lines`` into the payments stored by quarter; return them all."""
    incoming.validation_failures(lines).write.mode("append").parquet(quarantine_path)
    paths, _ = payment_store.merged_parts(store, lines)
    store.publish(paths)
    return payment_store.read_payments(store)


def build_fact(store: TableStore, as_of: dt.date | str | None = None, mode: str = fact.CLASSIC,
               tables: dict[str, DataFrame] | None = None) -> None:
    """Store payments and the whole fact, quarter by quarter, as the base of later refreshes.

    Both come from ``tables``, or from the store's own staging tables."""
    tables = tables or {name: store.read(name) for name in EXTRACT_ORDER}
    payment_store.store_payments(store, tables["payments"])
    fact_store.write_quarters(store, fact.fact_collections(tables, mode, as_of))


def refresh_fact(spark: SparkSession, store: TableStore, lines: DataFrame,
                 as_of: dt.date | str | None = None, mode: str = fact.CLASSIC,
                 tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Merge ``lines`` into payments, then rewrite only the touched quarters of the
    stored fact. Returns the whole stored fact after the refresh.

    A quarter is touched when a replaced or added payment is dated in it, before
    or after the merge; only the payments of these quarters are read. Touched quarters are published together with the merged
    payments and cleared once the fact is written, so a run that fails in between is
    made good by the next. One load audit row is appended.
    """
    audit = AuditLog(spark, f"{store.root}/_audit")
    run_id, started = uuid.uuid4().hex, now()
    try:
        incoming.validation_failures(lines).write.mode("append").parquet(f"{store.root}/_quarantine")
        paths, touched = payment_store.merged_parts(store, lines)
        stale = touched - {payment_store.UNDATED}
        if store.exists(STALE_TABLE):
            stale |= {tuple(r) for r in store.read(STALE_TABLE).collect()}
        store.publish(paths | {STALE_TABLE: store.write_version(
            STALE_TABLE, spark.createDataFrame(sorted(stale), STALE))})
        tables = dict(tables or {name: store.read(name) for name in EXTRACT_ORDER})
        tables["payments"] = payment_store.read_payments(store, stale)
        fact_store.write_quarters(store, fact_store.fact_for_quarters(tables, stale, mode, as_of), stale)
        store.replace(STALE_TABLE, spark.createDataFrame([], STALE))
    except Exception as exc:
        audit.append(run_id, [AuditEntry("load", ERROR, None, None, None, started, now(),
                                         str(exc) or type(exc).__name__)])
        raise
    audit.append(run_id, [AuditEntry("load", OK, None, None, None, started, now())])
    return fact_store.read_quarters(store)
