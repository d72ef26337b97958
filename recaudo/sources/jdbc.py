"""Relational tables over JDBC: batched writes and parallel reads by id range.

A read splits the id range into ``partitions`` slices, each read by its own
task with its own query. Rows whose id is NULL fall in no range, so they are
read by one more predicate of their own and never lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000, mode: str = "overwrite") -> None:
    """Write ``df`` to ``table``, each task inserting in batches of ``batch_size``."""
    (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).save())


def read_jdbc(spark: SparkSession, url: str, table: str, id_column: str,
              partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in parallel, one task per slice of ``id_column``'s range
    plus one for NULL ids."""
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url).options(**props)
              .option("query", f"SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi "
                               f"FROM {table}").load().first())
    if bounds is None or bounds["lo"] is None:
        predicates = [f"{id_column} IS NULL"]
    else:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        step = max(1, -(-(hi - lo + 1) // partitions))
        predicates = [f"{id_column} >= {start} AND {id_column} < {start + step}"
                      for start in range(lo, hi + 1, step)]
        predicates.append(f"{id_column} IS NULL")
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)
