"""Append-only run log: one row per extracted file and one per warehouse load.

Rows are only ever appended (a new Parquet file per append), never rewritten,
so earlier entries stay exactly as logged. A run adds a handful of rows, one per
file it attempted, so they are built on the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("proceso", T.StringType(), False),
    T.StructField("estado", T.StringType(), False),
    T.StructField("archivo_fuente", T.StringType(), True),
    T.StructField("registros_origen", T.LongType(), True),
    T.StructField("registros_insertados", T.LongType(), True),
    T.StructField("fecha_inicio", T.TimestampType(), False),
    T.StructField("fecha_fin", T.TimestampType(), False),
    T.StructField("mensaje", T.StringType(), True),
])

OK = "OK"
ERROR = "ERROR"


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class AuditEntry:
    proceso: str
    estado: str
    archivo_fuente: str | None
    registros_origen: int | None
    registros_insertados: int | None
    fecha_inicio: dt.datetime
    fecha_fin: dt.datetime
    mensaje: str | None = None


class AuditLog:
    """The run log stored as Parquet below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, run_id: str, entries: list[AuditEntry]) -> None:
        if not entries:
            return
        rows = [(run_id, e.proceso, e.estado, e.archivo_fuente, e.registros_origen,
                 e.registros_insertados, e.fecha_inicio, max(e.fecha_fin, e.fecha_inicio),
                 e.mensaje) for e in entries]
        (self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.path))

    def append_frame(self, rows: DataFrame) -> None:
        """Append rows computed by Spark (for example one per failed delivery)."""
        rows.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA.fields]) \
            .write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)
        except Exception as exc:  # nothing logged yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], AUDIT_SCHEMA)
            raise
