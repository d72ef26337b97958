"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.session import run_folder


def components(links: DataFrame) -> DataFrame:
    """Name the component of every node of ``links`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``root``, the smallest node reachable from it. Nodes without
    a link to another node are left out. Each pass hangs every node's larger
    neighbours, then its smaller ones, on the smallest node known there, which ends
    in stars after about log(n) passes. Passes are stored in the shared folder, so a
    lost executor costs one pass at most. A node with very many links is reduced
    before the shuffle and its links are joined, not gathered.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = _stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    state = _state(edges)
    step = 0
    while state[0]:
        step += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        hung = (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))
        lower = hung.groupBy("a").agg(F.min("b").alias("least"))
        pairs = hung.join(lower, "a")
        edges = _stored(pairs.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .union(lower.select("a", "least")).distinct(), f"{folder}/{step}")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _stored(edges: DataFrame, path: str) -> DataFrame:
    edges.write.parquet(path)
    return edges.sparkSession.read.schema("a long, b long").parquet(path)


def _state(edges: DataFrame) -> tuple:
    """Tells whether a pass changed anything: the number of links and their digest."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
