"""Load: rebuild the star schema from staging and publish it as one unit.

The six entity dimensions and the quarter dimension are written first; the fact
is then built from those written dimensions, so its surrogate keys are exactly
the stored ones and the fact's plan starts from stored files rather than from
the dimension lineage. The eight tables become visible together, in one
manifest append, only after all are written; a failure leaves the previous
warehouse readable, is logged and raised again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.operators import dimensions, fact
from recaudo.plans import erasure, history
from recaudo.plans.audit import ERROR, OK, AuditEntry, AuditLog, now
from recaudo.plans.store import TableStore
from recaudo.sources.staging import EXTRACT_ORDER

TIME_TABLE = "dim_tiempo"
FACT_TABLE = "fact_ciclo_recaudacion"
DIMENSION_ORDER = ["dim_organizacion", "dim_plan", "dim_metodo_pago", "dim_psp",
                   "dim_socio", "dim_captador"]


class IncompleteDelivery(ValueError):
    """The new fact lacks too much of what the visible one holds, so it was not published."""

    def __init__(self, lost: list[tuple[int, int]], rows: int):
        quarters = ", ".join(f"T{quarter} {year}" for year, quarter in lost)
        super().__init__(f"too many charges are missing in {quarters}; the warehouse was left unchanged")
        self.lost = lost
        self.rows = rows


def staging_frames(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in EXTRACT_ORDER}


def write_dimensions(store: TableStore, tables: dict[str, DataFrame],
                     as_of: dt.date | str | None) -> dict[str, str]:
    """Write the entity dimensions of all given tables as unpublished versions."""
    dims = dimensions.entity_dimensions(tables, as_of)
    return {name: store.write_version(name, dims[name]) for name in DIMENSION_ORDER if name in dims}


def build_dimensions(spark: SparkSession, store: TableStore,
                     as_of: dt.date | str | None = None,
                     tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild and publish the six entity dimensions together; summarise them.

    They are built from ``tables``, or from the store's own staging tables."""
    paths = write_dimensions(store, tables or staging_frames(store), as_of)
    store.publish(paths)
    frames = []
    for name in DIMENSION_ORDER:
        dim = spark.read.parquet(paths[name])
        key = dimensions.ENTITY_DIMENSIONS[name][2]
        current = (F.count_if(F.col("is_current")) if "is_current" in dim.columns
                   else F.lit(None).cast("long"))
        frames.append(dim.agg(F.count(F.lit(1)).alias("filas"),
                              F.count_distinct(key).alias("claves_distintas"),
                              current.alias("actuales"))
                      .select(F.lit(name).alias("dimension"), "*"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def load_warehouse(spark: SparkSession, store: TableStore, audit: AuditLog,
                   as_of: dt.date | str | None = None,
                   mode: str = fact.CLASSIC, tables: dict[str, DataFrame] | None = None,
                   snapshots: DataFrame | None = None, most_lost: float | None = None) -> dict[str, str]:
    """Rebuild dimensions and fact from the published staging tables, or from ``tables``.

    Returns the published folders. One ``load`` audit row is appended, OK or
    ERROR with the message; an error is raised again after logging.

    With ``snapshots``, full member extracts by cut, the member dimension keeps its
    history: cuts not merged yet are merged and published first, and each fact row then
    has the key of the member version of its quarter.

    With ``most_lost``, say 0.1, ``IncompleteDelivery`` is raised instead of publishing if a quarter
    has lost more than that share of its charges since the last load.
    """
    started = now()
    try:
        tables = tables or staging_frames(store)
        versions = None
        if snapshots is not None:
            versions = history.apply_cuts(spark, store, snapshots)
            tables = {name: table for name, table in tables.items() if name != "socios"}
        elif "socios" in tables:
            tables = tables | {"socios": erasure.without_erased(store, tables["socios"])}
        paths = write_dimensions(store, tables, as_of)
        paths[TIME_TABLE] = store.write_version(TIME_TABLE,
                                                dimensions.dim_time(tables["payments"]))
        stored = {name: spark.read.parquet(paths[name]) for name in DIMENSION_ORDER if name in paths}
        rows = fact.fact_rows(tables, mode, as_of, dimensions=stored,
                              time=spark.read.parquet(paths[TIME_TABLE]), member_versions=versions)
        paths[FACT_TABLE] = store.write_version(
            FACT_TABLE, rows.select(*fact.STORED_FACT_COLUMNS))
        if most_lost is not None and store.exists(FACT_TABLE):
            built = spark.read.parquet(paths[FACT_TABLE])
            if lost := lost_quarters(store.read(FACT_TABLE), built, most_lost):
                raise IncompleteDelivery(lost, built.count())
        store.publish(paths)
    except Exception as exc:
        audit.append(uuid.uuid4().hex, [AuditEntry(
            "load", ERROR, None, None, None, started, now(), str(exc) or type(exc).__name__)])
        raise
    audit.append(uuid.uuid4().hex, [AuditEntry("load", OK, None, None, None, started, now())])
    return paths


def lost_quarters(visible: DataFrame, built: DataFrame, most_lost: float) -> list[tuple[int, int]]:
    """Quarters of the ``visible`` fact that lose more than the share ``most_lost`` of their charge
    attempts in the ``built`` one; a quarter that is missing there loses all."""
    def attempts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("anio", "trimestre").agg(F.coalesce(F.sum("intentos_cobro"), F.lit(0)).alias(name))

    both = attempts(visible, "antes").join(attempts(built, "ahora"), ["anio", "trimestre"], "left")
    lost = F.col("antes") - F.coalesce("ahora", F.lit(0))
    share = F.lit(str(most_lost)).cast("decimal(10,6)")  # exact, so that a tenth is a tenth
    return [tuple(row) for row in both.where(lost > share * F.col("antes")).select("anio", "trimestre")
            .orderBy("anio", "trimestre").collect()]  # bounded by the calendar


@dataclass(frozen=True)
class GuardedLoad:
    """What became of a guarded load: the quarters that lost too much and the fact rows it built."""

    lost: list[tuple[int, int]]
    rows: int

    @property
    def published(self) -> bool:
        return not self.lost


def load_if_complete(spark: SparkSession, store: TableStore, audit: AuditLog, as_of: dt.date | str | None = None,
                     mode: str = fact.CLASSIC, tables: dict[str, DataFrame] | None = None,
                     most_lost: float = 0.1) -> GuardedLoad:
    """Load the warehouse, but keep the visible one if the delivery turns out to be incomplete.

    A refused load is logged like a failed one, with the quarters that lost too much, and its
    tables are never visible. The first load has nothing to compare with.
    """
    try:
        paths = load_warehouse(spark, store, audit, as_of, mode, tables, most_lost=most_lost)
    except IncompleteDelivery as refused:
        return GuardedLoad(refused.lost, refused.rows)
    return GuardedLoad([], spark.read.parquet(paths[FACT_TABLE]).count())


def stored_fact_with_ids(store: TableStore, extra: list[str] | None = None) -> DataFrame:
    """The stored fact joined to its stored dimensions, natural ids for keys. ``extra`` names
    more of its columns to return."""
    extra = extra or []
    fact_rows = store.read(FACT_TABLE)
    time = store.read(TIME_TABLE).select("tiempo_key", F.col("anio").alias("_anio"),
                                         F.col("trimestre").alias("_trimestre"),
                                         "nombre_trimestre")
    out = fact_rows.join(time, "tiempo_key")
    lookups = [("dim_organizacion", "organizacion_key", "organizacion_id_origen", "inner"),
               ("dim_plan", "plan_key", "plan_id_origen", "inner"),
               ("dim_metodo_pago", "metodopago_key", "metodopago_id_origen", "inner"),
               ("dim_psp", "psp_key", "psp_id_origen", "inner"),
               ("dim_socio", "socio_key", "socio_id_origen", "inner"),
               ("dim_captador", "captador_key", "captador_id_origen", "left")]
    for table, key, natural, how in lookups:
        out = out.join(store.read(table).select(key, natural), key, how)
    return out.select(
        "subscription_id_origen", F.col("_anio").alias("anio"),
        F.col("_trimestre").alias("trimestre"), "nombre_trimestre",
        "organizacion_id_origen", "plan_id_origen", "metodopago_id_origen",
        "psp_id_origen", "socio_id_origen", "captador_id_origen", *fact.MEASURES, *extra)


def stored_fact_with_versions(store: TableStore) -> DataFrame:
    """The stored fact with each member as it was in the row's quarter."""
    members = history.read_history(store).select(
        "socio_key", F.col("socio_id_origen").alias("socio_id"), "comuna", F.col("estado").alias("estado_socio"),
        "fecha_inicio_vigencia")
    return store.read(FACT_TABLE).join(members, "socio_key").select(
        "subscription_id_origen", "anio", "trimestre", "socio_id", "comuna", "estado_socio", "fecha_inicio_vigencia",
        "monto_intentado", "monto_cobrado_ok", "monto_abonado", "intentos_cobro", "exito_trimestre")


def stored_versions(store: TableStore) -> DataFrame:
    """``tabla``, visible rows (``filas``) and copies in storage (``versiones``) of each warehouse table."""
    rows = [(name, store.read(name).count(), len(store.versions(name)))
            for name in [TIME_TABLE, *DIMENSION_ORDER, FACT_TABLE]]
    return store.spark.createDataFrame(rows, "tabla string, filas long, versiones long")
