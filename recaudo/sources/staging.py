"""Staging schemas and readers for the nine extracts and the two feeds.

Each staging table keeps its extract's columns and types. Text columns carry the
length limit the warehouse declares for them; readers never enforce it, but
ingestion rejects a file holding a longer value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
LONG = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()
TEXT = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The nine extracts, in the order ingestion loads them.
SCHEMAS: dict[str, T.StructType] = {
    "socios": _schema(
        ("socio_id", LONG), ("rut", TEXT), ("genero", TEXT), ("edad", INT),
        ("comuna", TEXT), ("fecha_ingreso", DATE), ("estado", TEXT)),
    "subscriptions": _schema(
        ("subscription_id", LONG), ("socio_id", LONG), ("plan_id", LONG),
        ("organizacion_id", LONG), ("metodopago_id", LONG), ("psp_id", LONG),
        ("captador_id", LONG), ("fecha_inicio", DATE), ("fecha_fin", DATE),
        ("estado", TEXT)),
    "payments": _schema(
        ("payment_id", LONG), ("subscription_id", LONG), ("fecha_pago", DATE),
        ("monto_intentado", MONEY), ("monto_pagado", MONEY), ("estado_pago", TEXT),
        ("metodo_pago", TEXT)),
    "settlements": _schema(
        ("settlement_id", LONG), ("payment_id", LONG), ("fecha_abono", DATE),
        ("monto_abonado", MONEY), ("dias_hasta_abono", INT)),
    "planes": _schema(
        ("plan_id", LONG), ("nombre_plan", TEXT), ("monto_mensual", MONEY),
        ("periodicidad", TEXT), ("tipo_plan", TEXT)),
    "organizaciones": _schema(
        ("organizacion_id", LONG), ("nombre_org", TEXT), ("rut", TEXT),
        ("region", TEXT), ("segmento", TEXT), ("fecha_ingreso", DATE)),
    "metodos_pago": _schema(
        ("metodopago_id", LONG), ("tipo_metodo", TEXT), ("entidad_bancaria", TEXT),
        ("categoria", TEXT)),
    "psp": _schema(
        ("psp_id", LONG), ("nombre_psp", TEXT), ("pais", TEXT),
        ("tipo_conciliacion", TEXT)),
    "captadores": _schema(
        ("captador_id", LONG), ("nombre_captador", TEXT), ("canal", TEXT),
        ("tipo_captacion", TEXT), ("campania", TEXT), ("fecha_inicio_campania", DATE)),
}

EXTRACT_ORDER = list(SCHEMAS)

# Declared text lengths of the staging tables; any other text column holds 50.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "socios": {"rut": 20, "genero": 10, "comuna": 50, "estado": 30},
    "subscriptions": {"estado": 20},
    "payments": {"estado_pago": 20, "metodo_pago": 50},
    "settlements": {},
    "planes": {"nombre_plan": 100, "periodicidad": 20, "tipo_plan": 50},
    "organizaciones": {"nombre_org": 100, "rut": 20, "region": 50, "segmento": 50},
    "metodos_pago": {"tipo_metodo": 50, "entidad_bancaria": 50, "categoria": 50},
    "psp": {"nombre_psp": 50, "pais": 50, "tipo_conciliacion": 50},
    "captadores": {"nombre_captador": 100, "canal": 50, "tipo_captacion": 50,
                   "campania": 100},
}

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("fecha_corte", DATE, True)] + list(SCHEMAS["socios"].fields))

# Incoming payment lines: file, line, arrival stamp, then the payment columns as text.
INCOMING_SCHEMA = _schema(
    ("archivo", TEXT), ("linea", LONG), ("extraido_en", T.TimestampType()),
    ("payment_id", TEXT), ("subscription_id", TEXT), ("fecha_pago", TEXT),
    ("monto_intentado", TEXT), ("monto_pagado", TEXT), ("estado_pago", TEXT),
    ("metodo_pago", TEXT))


def text_limit(table: str, column: str) -> int:
    return TEXT_LIMITS.get(table, {}).get(column, 50)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Staging:
    """Lazy handles on the staged tables below one root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def socios(self) -> DataFrame:
        return self.table("socios")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def settlements(self) -> DataFrame:
        return self.table("settlements")

    @property
    def planes(self) -> DataFrame:
        return self.table("planes")

    @property
    def organizaciones(self) -> DataFrame:
        return self.table("organizaciones")

    @property
    def metodos_pago(self) -> DataFrame:
        return self.table("metodos_pago")

    @property
    def psp(self) -> DataFrame:
        return self.table("psp")

    @property
    def captadores(self) -> DataFrame:
        return self.table("captadores")

    @property
    def socio_snapshots(self) -> DataFrame:
        return self.table("socio_snapshots")

    @property
    def pagos_entrantes(self) -> DataFrame:
        return self.table("pagos_entrantes")
