"""Member reports and type-2 member history.

Tax ids (rut) are validated with JVM expressions only: the modulo-11 check digit
is a higher-order ``aggregate`` over the digits, so no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recaudo.functions.text import pseudonymize
from recaudo.operators.dimensions import MEMBER_ATTRIBUTES, MEMBER_COLUMNS, member_rows
from recaudo.operators.keys import with_surrogate_key


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once for each row however often ``use`` names it.

    Spark copies an expression to each place that names it when it moves a filter towards the scan."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def rut_canonical(rut: Column) -> Column:
    """Trimmed, dots and dashes removed, 'k' upper-cased, a dash before the last
    character; NULL unless that is 7 or 8 digits, a dash and a digit or 'K'."""
    bare = F.translate(F.regexp_replace(rut, r"^\s+|\s+$", ""), "k.-", "K")
    return _once(bare, lambda text: F.when(text.rlike("^[0-9]{7,8}[0-9K]$"), F.concat(
        F.substring(text, 1, F.length(text) - 1), F.lit("-"), F.substring(text, -1, 1))))


def rut_check_digit(body: Column) -> Column:
    """Modulo-11 check character of a digit string: weights 2..7 repeating from the
    right, 11 - (sum mod 11), where 11 gives '0' and 10 gives 'K'.

    ``body`` is evaluated once and not once per digit, as it may be costly itself."""
    weighted = F.transform(F.split(F.reverse(body), ""), lambda digit, i: digit.cast("int") * (i % 6 + 2))
    digits = F.array(*[F.lit(c) for c in "0K987654321"])
    return F.aggregate(weighted, F.lit(0), lambda total, value: total + value, lambda total: F.get(digits, total % 11))


def rut_validation(socios: DataFrame) -> DataFrame:
    """Each distinct (member, tax id) with its canonical form and a verdict:
    'nulo', 'formato', 'digito' or 'valido'."""
    pairs = socios.select("socio_id", "rut").distinct()
    with_canon = pairs.select("socio_id", "rut", rut_canonical(F.col("rut")).alias("rut_canonico"))
    estado = F.when(F.col("rut").isNull(), "nulo").otherwise(_once(F.col("rut_canonico"), lambda canon: (
        F.when(canon.isNull(), "formato")
        .when(rut_check_digit(F.substring_index(canon, "-", 1)) != F.substring_index(canon, "-", -1), "digito")
        .otherwise("valido"))))
    return with_canon.select("socio_id", "rut", "rut_canonico", estado.alias("estado_rut"))


def duplicates_by_rut(socios: DataFrame) -> DataFrame:
    """Valid canonical tax ids held by more than one member id."""
    valid = rut_validation(socios).where(F.col("estado_rut") == "valido")
    return (valid.groupBy("rut_canonico")
            .agg(F.count_distinct("socio_id").alias("miembros"),
                 F.array_sort(F.collect_set("socio_id")).alias("socio_ids"),
                 F.count_distinct("rut").alias("grafias"))
            .where(F.col("miembros") > 1))


def pseudonymized_ids(socios: DataFrame) -> DataFrame:
    """Each tax id spelling, NULL included, with its hash and member count."""
    return (socios.groupBy("rut")
            .agg(F.count_distinct("socio_id").alias("miembros"))
            .select("rut", pseudonymize("rut").alias("rut_hash"), "miembros"))


SNAPSHOT_ATTRIBUTES = ["rut", "genero", "edad", "comuna", "fecha_ingreso", "estado"]


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Attribute changes of each member between consecutive cuts in which it appears.

    The window is partitioned by member: a member holds one row per cut, so no
    partition grows beyond the number of cuts.
    """
    rows = snapshots.distinct()
    w = Window.partitionBy("socio_id").orderBy("fecha_corte")
    prev = rows.select(
        "socio_id", "fecha_corte",
        F.lag("fecha_corte").over(w).alias("corte_anterior"),
        *[F.col(c).alias(f"n_{c}") for c in SNAPSHOT_ATTRIBUTES],
        *[F.lag(c).over(w).alias(f"a_{c}") for c in SNAPSHOT_ATTRIBUTES])
    prev = prev.where(F.col("corte_anterior").isNotNull())

    def as_text(c: str) -> Column:
        if c == "fecha_ingreso":
            return F.date_format(F.col(c), "yyyy-MM-dd")
        return F.col(c).cast("string")

    changes = F.array(*[
        F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"n_{c}")), F.struct(
            F.lit(c).alias("atributo"),
            as_text(f"a_{c}").alias("valor_anterior"),
            as_text(f"n_{c}").alias("valor_nuevo")))
        for c in SNAPSHOT_ATTRIBUTES])
    return (prev.select("socio_id", "fecha_corte", "corte_anterior",
                        F.explode(F.array_compact(changes)).alias("c"))
            .select("socio_id", "fecha_corte", "corte_anterior", "c.atributo",
                    "c.valor_anterior", "c.valor_nuevo"))


def _same_attributes(prefix_a: str, prefix_b: str) -> Column:
    cond = F.lit(True)
    for c in MEMBER_ATTRIBUTES:
        cond = cond & F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
    return cond


def merge_member_cut(current: DataFrame, cut: DataFrame, as_of: dt.date, start: int) -> tuple[DataFrame, DataFrame]:
    """Apply one full member extract at ``as_of`` to the current versions of all members.

    ``cut`` holds one row per member in staging form. Returns the current versions after
    it, and those that it closes. A new member opens a version from ``fecha_ingreso``
    (``as_of`` when that is NULL or later). A member whose tracked attributes changed has
    its version closed the day before ``as_of`` and a new one opened at ``as_of``. All other
    versions are kept, keys included; new ones are numbered from ``start``.
    """
    day = F.lit(as_of)
    incoming = member_rows(cut)
    cur = current.select(F.col("socio_id_origen").alias("id"),
                         *[F.col(c).alias(f"c_{c}") for c in MEMBER_ATTRIBUTES],
                         F.lit(True).alias("present"))
    inc = incoming.select(F.col("socio_id_origen").alias("id"),
                          *[F.col(c).alias(f"i_{c}") for c in MEMBER_ATTRIBUTES])
    paired = inc.join(cur, "id", "left")
    is_new = F.col("present").isNull()
    changed = F.col("present") & ~_same_attributes("c_", "i_")
    start_day = F.when(is_new, F.when(F.col("i_fecha_ingreso").isNull()
                                      | (F.col("i_fecha_ingreso") > day), day)
                       .otherwise(F.col("i_fecha_ingreso"))).otherwise(day)
    opened = paired.where(is_new | changed).select(
        F.col("id").alias("socio_id_origen"),
        *[F.col(f"i_{c}").alias(c) for c in MEMBER_ATTRIBUTES],
        start_day.alias("fecha_inicio_vigencia"),
        F.lit(None).cast("date").alias("fecha_fin_vigencia"),
        F.lit(True).alias("is_current"))
    closing = paired.where(changed).select(F.col("id").alias("socio_id_origen"))
    closed = current.join(closing, "socio_id_origen", "left_semi").withColumns(
        {"fecha_fin_vigencia": F.date_sub(day, 1), "is_current": F.lit(False)})
    kept = current.join(closing, "socio_id_origen", "left_anti")
    new_rows = with_surrogate_key(opened, "socio_key", start=start)
    return kept.select(*MEMBER_COLUMNS).union(new_rows.select(*MEMBER_COLUMNS)), closed.select(*MEMBER_COLUMNS)


def snapshot_cuts(snapshots: DataFrame) -> list[dt.date]:
    """The cut dates of a snapshot table, oldest first (a few per year)."""
    return [r[0] for r in snapshots.select("fecha_corte").distinct()
            .orderBy("fecha_corte").collect()]
