"""Incoming payment lines: null tokens, conversion to staging types and validation.

Lines arrive as text. Every rule is a JVM expression (regular expressions,
``try_cast``, ``try_to_date``), so validation stays inside whole-stage code
generation and works the same in batch and in Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recaudo.sources.convert import to_date, to_id, to_money


# Text that stands for a missing value in the extracts; matched exactly.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null"]

LINE_KEYS = ["archivo", "linea", "extraido_en"]
PAYMENT_TEXT_COLUMNS = ["payment_id", "subscription_id", "fecha_pago", "monto_intentado",
                        "monto_pagado", "estado_pago", "metodo_pago"]
ID_COLUMNS = ["payment_id", "subscription_id"]
DATE_COLUMNS = ["fecha_pago"]
MONEY_COLUMNS = ["monto_intentado", "monto_pagado"]
TEXT_LIMITS = {"estado_pago": 20, "metodo_pago": 50}


def null_token(value: Column, tokens: list[str] = NULL_TOKENS) -> Column:
    """NULL when the text is exactly one of ``tokens``, else the text unchanged."""
    return F.when(~value.isin(tokens), value)


def normalize_nulls(lines: DataFrame, columns: list[str] = PAYMENT_TEXT_COLUMNS) -> DataFrame:
    return lines.select(*[null_token(F.col(c)).alias(c) if c in columns else F.col(c)
                          for c in lines.columns])


def _convert(column: str, value: Column) -> Column:
    if column in ID_COLUMNS:
        return to_id(value)
    if column in DATE_COLUMNS:
        return to_date(value)
    if column in MONEY_COLUMNS:
        return to_money(value)
    return F.when(F.char_length(value) <= TEXT_LIMITS[column], value)


def failure_reason(column: str, value: Column) -> Column:
    """'longitud', 'tipo' or NULL for one normalized text value."""
    bad = value.isNotNull() & _convert(column, value).isNull()
    reason = "longitud" if column in TEXT_LIMITS else "tipo"
    return F.when(bad, F.lit(reason))


def converted_lines(lines: DataFrame) -> DataFrame:
    """Lines with null tokens removed, converted values and a ``_bad`` count of
    values that fail conversion."""
    norm = normalize_nulls(lines)
    bad = sum((F.when(failure_reason(c, F.col(c)).isNotNull(), 1).otherwise(0)
               for c in PAYMENT_TEXT_COLUMNS), F.lit(0))
    return norm.select(*LINE_KEYS, *[_convert(c, F.col(c)).alias(c)
                                     for c in PAYMENT_TEXT_COLUMNS],
                       bad.alias("_bad"))


def validation_failures(lines: DataFrame) -> DataFrame:
    """One row per line and column whose non-NULL value fails conversion."""
    norm = normalize_nulls(lines)
    failures = F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(f"_raw_{c}").alias("valor"),
                 failure_reason(c, F.col(c)).alias("motivo"))
        for c in PAYMENT_TEXT_COLUMNS])
    raw = lines.select(*LINE_KEYS, *[F.col(c).alias(f"_raw_{c}")
                                     for c in PAYMENT_TEXT_COLUMNS],
                       *PAYMENT_TEXT_COLUMNS)
    norm = normalize_nulls(raw)
    return (norm.select(*LINE_KEYS, F.explode(failures).alias("f"))
            .where(F.col("f.motivo").isNotNull())
            .select(*LINE_KEYS, "f.columna", "f.valor", "f.motivo"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Each line whose values all convert, with its converted values."""
    conv = converted_lines(lines)
    return conv.where(F.col("_bad") == 0).drop("_bad")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Each line with a failing value, with its raw values and the failing columns."""
    fails = (validation_failures(lines)
             .groupBy(*LINE_KEYS)
             .agg(F.array_sort(F.collect_list(F.concat_ws(":", "columna", "motivo")))
                  .alias("motivos")))
    return lines.join(fails, LINE_KEYS)


def deliveries_with_failures(lines: DataFrame) -> DataFrame:
    """(archivo, extraido_en) deliveries holding a failing line, with counts."""
    conv = converted_lines(lines)
    return (conv.groupBy("archivo", "extraido_en")
            .agg(F.count(F.lit(1)).alias("lineas"),
                 F.count_if(F.col("_bad") > 0).alias("lineas_malas"))
            .where(F.col("lineas_malas") > 0))


def failed_delivery_audit_rows(lines: DataFrame) -> DataFrame:
    """One ERROR extract audit row per delivery holding a failing value."""
    stamp = F.current_timestamp().cast("timestamp_ntz").cast("timestamp")
    return deliveries_with_failures(lines).select(
        F.concat_ws("@", "archivo", F.col("extraido_en").cast("string")).alias("run_id"),
        F.lit("extract").alias("proceso"), F.lit("ERROR").alias("estado"),
        F.col("archivo").alias("archivo_fuente"),
        F.col("lineas").cast("long").alias("registros_origen"),
        F.lit(0).cast("long").alias("registros_insertados"),
        stamp.alias("fecha_inicio"), stamp.alias("fecha_fin"),
        F.format_string("%d of %d lines hold values that do not convert",
                        "lineas_malas", "lineas").alias("mensaje"))


def coerce_deliveries(lines: DataFrame) -> DataFrame:
    """Converted lines of the deliveries in which every value converts.

    Failing deliveries are found with a map-side combined aggregate, then removed
    with an anti join, so one very large delivery never lands in a single task.
    """
    conv = converted_lines(lines)
    failed = deliveries_with_failures(lines).select("archivo", "extraido_en")
    return (conv.join(failed, ["archivo", "extraido_en"], "left_anti")
            .select(*LINE_KEYS, *PAYMENT_TEXT_COLUMNS))


def late_lines(lines: DataFrame) -> DataFrame:
    """Valid dated lines that arrived after the last day of their payment's quarter."""
    valid = valid_lines(lines).where(F.col("fecha_pago").isNotNull())
    q_end = F.date_sub(F.add_months(F.trunc("fecha_pago", "quarter"), 3), 1)
    return valid.where(F.to_date("extraido_en") > q_end)


def late_quarter_restatements(lines: DataFrame) -> DataFrame:
    """Quarters reopened by late lines, with counts and arrival bounds."""
    return (late_lines(lines)
            .groupBy(F.year("fecha_pago").cast("int").alias("anio"),
                     F.quarter("fecha_pago").cast("int").alias("trimestre"))
            .agg(F.count(F.lit(1)).alias("lineas_tardias"),
                 F.count_distinct("payment_id").alias("pagos"),
                 F.min("extraido_en").alias("primera_llegada"),
                 F.max("extraido_en").alias("ultima_llegada")))


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether every copy holds the same lines.

    Each delivery is summarised by its line count and an order-independent
    fingerprint (sum and xor-free sum of squares of 64-bit line hashes), so
    copies are compared without gathering their lines into one place.
    """
    h = F.xxhash64("linea", *PAYMENT_TEXT_COLUMNS)
    per_delivery = (lines.groupBy("archivo", "extraido_en")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.sum(h.cast("decimal(20,0)")).alias("s1"),
                         F.sum(F.pmod(h, F.lit(2147483647)).cast("decimal(38,0)")
                               * F.pmod(h, F.lit(2147483647)).cast("decimal(38,0)"))
                         .alias("s2")))
    per_file = (per_delivery.groupBy("archivo")
                .agg(F.count(F.lit(1)).alias("entregas"),
                     F.min("extraido_en").alias("primera"),
                     F.max("extraido_en").alias("ultima"),
                     F.min("n").alias("lineas_min"), F.max("n").alias("lineas_max"),
                     F.count_distinct("n", "s1", "s2").alias("_firmas")))
    return per_file.where(F.col("entregas") > 1).select(
        "archivo", "entregas", "primera", "ultima", "lineas_min", "lineas_max",
        (F.col("_firmas") == 1).alias("identicas"))


def latest_valid_lines(lines: DataFrame) -> DataFrame:
    """For each payment id among valid lines, the line that wins: latest arrival,
    then greatest file name, then greatest line number.

    A max over a struct ordered by those three keys is an ordinary aggregate,
    combined map-side, so a payment id sent many times never gathers in one task.
    """
    valid = valid_lines(lines)
    winner = F.max(F.struct("extraido_en", "archivo", "linea",
                            *[F.col(c).alias(f"v_{c}") for c in PAYMENT_TEXT_COLUMNS]))
    best = valid.groupBy("payment_id").agg(winner.alias("w"))
    return best.select("w.extraido_en", "w.archivo", "w.linea",
                       *[F.col(f"w.v_{c}").alias(c) for c in PAYMENT_TEXT_COLUMNS])


def merge_payments(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Staged payments upserted by payment id with the winning valid incoming lines."""
    winners = latest_valid_lines(lines).where(F.col("payment_id").isNotNull())
    kept = payments.join(winners.select("payment_id"), "payment_id", "left_anti")
    return kept.unionByName(winners.select(*PAYMENT_TEXT_COLUMNS))
