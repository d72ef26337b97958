"""The nightly run: extract the day's files into staging, then load the warehouse.

Both steps publish atomically (each staging table on its own, the warehouse as
one unit), so a run stopped or failed at any point leaves every table at its
last complete version, and simply running again resumes the work. The load
runs over whatever staging holds after the extract, including tables kept from
earlier nights when tonight's file failed; when staging cannot support a load,
the failure is logged and the previous warehouse stays current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recaudo.plans import ingest, warehouse
from recaudo.plans.audit import AuditLog
from recaudo.plans.store import TableStore


def nightly_refresh(spark: SparkSession, store: TableStore, audit: AuditLog,
                    files: dict[str, str | list[str]],
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Extract then load; returns the audit rows the run appended."""
    before = audit.read().select("run_id").distinct()
    ingest.ingest_staging(spark, store, audit, files)
    try:
        warehouse.load_warehouse(spark, store, audit, as_of)
    except Exception:
        # A failed load is logged, and the previous warehouse stays published. Anything
        # that left no entry, such as a log that can't be written, is raised.
        if audit.read().join(before, "run_id", "left_anti").where("proceso = 'load'").isEmpty():
            raise
    return (audit.read().join(before, "run_id", "left_anti")
            .select("proceso", "estado", "archivo_fuente", "registros_origen",
                    "registros_insertados", "fecha_inicio", "fecha_fin", "mensaje"))
