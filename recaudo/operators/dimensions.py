"""Dimension builders: the quarter axis and six entity dimensions.

Entity dimensions emit one row per staging row: nothing is filtered, trimmed,
re-cased or deduplicated, so a repeated staging row or id gives repeated
dimension rows, each with its own surrogate key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recaudo.functions import dates
from recaudo.functions.text import pseudonymize
from recaudo.operators.keys import with_surrogate_key

TIME_COLUMNS = ["tiempo_key", "anio", "trimestre", "fecha_inicio_trimestre",
                "fecha_fin_trimestre", "nombre_trimestre", "es_primer_trimestre",
                "es_ultimo_trimestre"]


def dim_time(payments: DataFrame) -> DataFrame:
    """One row per calendar quarter holding a dated payment, keyed 1, 2, ... in order.

    Every payment counts, whatever its status or subscription. Quarters without
    payments are not filled in.
    """
    quarters = (payments.where(F.col("fecha_pago").isNotNull())
                .select(dates.year("fecha_pago").alias("anio"),
                        dates.quarter("fecha_pago").alias("trimestre"))
                .distinct())
    # A few rows per year of data: the ordered window runs on a tiny table.
    return quarters.select(
        F.row_number().over(Window.orderBy("anio", "trimestre")).cast("long")
        .alias("tiempo_key"),
        "anio", "trimestre",
        dates.quarter_start("anio", "trimestre").alias("fecha_inicio_trimestre"),
        dates.quarter_end("anio", "trimestre").alias("fecha_fin_trimestre"),
        dates.quarter_label("anio", "trimestre").alias("nombre_trimestre"),
        (F.col("trimestre") == 1).alias("es_primer_trimestre"),
        (F.col("trimestre") == 4).alias("es_ultimo_trimestre"))


def dim_organization(organizaciones: DataFrame) -> DataFrame:
    """Organizations with their tax id in clear; ``activo`` is true."""
    rows = organizaciones.select(
        F.col("organizacion_id").alias("organizacion_id_origen"),
        "nombre_org", "rut", "region", "segmento", "fecha_ingreso",
        F.lit(True).alias("activo"))
    return with_surrogate_key(rows, "organizacion_key")


def dim_plan(planes: DataFrame) -> DataFrame:
    """Plans with empty validity dates; ``activo`` is true."""
    rows = planes.select(
        F.col("plan_id").alias("plan_id_origen"),
        "nombre_plan", "monto_mensual", "periodicidad", "tipo_plan",
        F.lit(None).cast("date").alias("fecha_inicio"),
        F.lit(None).cast("date").alias("fecha_fin"),
        F.lit(True).alias("activo"))
    return with_surrogate_key(rows, "plan_key")


def dim_payment_method(metodos_pago: DataFrame) -> DataFrame:
    """Payment methods: type, bank and category."""
    rows = metodos_pago.select(
        F.col("metodopago_id").alias("metodopago_id_origen"),
        "tipo_metodo", "entidad_bancaria", "categoria")
    return with_surrogate_key(rows, "metodopago_key")


def dim_provider(psp: DataFrame) -> DataFrame:
    """Payment providers; ``activo`` is true."""
    rows = psp.select(
        F.col("psp_id").alias("psp_id_origen"),
        "nombre_psp", "pais", "tipo_conciliacion", F.lit(True).alias("activo"))
    return with_surrogate_key(rows, "psp_key")


def dim_recruiter(captadores: DataFrame) -> DataFrame:
    """Recruiters: name, channel, recruitment type, campaign and its start."""
    rows = captadores.select(
        F.col("captador_id").alias("captador_id_origen"),
        "nombre_captador", "canal", "tipo_captacion", "campania",
        "fecha_inicio_campania")
    return with_surrogate_key(rows, "captador_key")


def as_of_column(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


MEMBER_ATTRIBUTES = ["rut_hash", "genero", "edad", "comuna", "fecha_ingreso", "estado"]
MEMBER_COLUMNS = ["socio_key", "socio_id_origen", *MEMBER_ATTRIBUTES,
                  "fecha_inicio_vigencia", "fecha_fin_vigencia", "is_current"]


def member_rows(socios: DataFrame) -> DataFrame:
    """Member attributes as the dimension stores them: the tax id replaced by its hash."""
    return socios.select(
        F.col("socio_id").alias("socio_id_origen"),
        pseudonymize("rut").alias("rut_hash"),
        "genero", "edad", "comuna", "fecha_ingreso", "estado")


def dim_member(socios: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One open, current version per staged member row.

    Each version is valid from ``fecha_ingreso``, or from ``as_of`` when that is
    NULL (``as_of`` defaults to today). The clear tax id is not kept.
    """
    rows = member_rows(socios).select(
        "*",
        F.coalesce(F.col("fecha_ingreso"), as_of_column(as_of)).alias("fecha_inicio_vigencia"),
        F.lit(None).cast("date").alias("fecha_fin_vigencia"),
        F.lit(True).alias("is_current"))
    return with_surrogate_key(rows, "socio_key")


ENTITY_DIMENSIONS = {
    "dim_organizacion": ("organizaciones", dim_organization, "organizacion_key"),
    "dim_plan": ("planes", dim_plan, "plan_key"),
    "dim_metodo_pago": ("metodos_pago", dim_payment_method, "metodopago_key"),
    "dim_psp": ("psp", dim_provider, "psp_key"),
    "dim_socio": ("socios", dim_member, "socio_key"),
    "dim_captador": ("captadores", dim_recruiter, "captador_key"),
}


def entity_dimensions(tables: dict[str, DataFrame],
                      as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """The entity dimensions of all staging tables given, six if all are."""
    out = {}
    for name, (source, builder, _key) in ENTITY_DIMENSIONS.items():
        if source not in tables:
            continue
        if builder is dim_member:
            out[name] = dim_member(tables[source], as_of)
        else:
            out[name] = builder(tables[source])
    return out
