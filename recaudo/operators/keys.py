"""Surrogate keys numbered in parallel, from the rows' values alone.

A global ``row_number()`` needs every row in one task. Instead, a hash of all its
columns puts each row in one of ``BUCKETS`` buckets. Rows are numbered within
their bucket, and the rows of all buckets before it are added. Exact repeats are
folded to one row with a count first, so they meet in no task, and are unfolded
into keys in a row at the end. Keys thus depend on the data only, never on
partitioning or on what a plan reuses, and a rerun on equal input gives equal keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The table of bucket sizes has this many rows at most, whatever the data.
BUCKETS = 4096


def with_surrogate_key(df: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Add a bigint column ``key`` numbering all rows from ``start`` without gaps."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(BUCKETS)).alias("_bucket")
    folded = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).select("*", bucket)
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    # Counted on the rows as they come: only sizes are shuffled for it.
    sizes = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_bucket", F.coalesce(
        F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    before = F.coalesce(F.sum("_copies").over(
        Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = folded.withColumn("_before", before).join(F.broadcast(offsets), "_bucket")
    first = F.col("_offset") + F.col("_before") + F.lit(start)
    return numbered.select(
        F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias(key), *df.columns)


def key_summary(name: str, dimension: DataFrame, key: str) -> DataFrame:
    """Rows, distinct keys and NULL keys of one dimension."""
    return dimension.agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct(key).alias("claves_distintas"),
        F.count_if(F.col(key).isNull()).alias("claves_nulas"),
    ).select(F.lit(name).alias("dimension"), "*")
