"""CSV extracts: UTF-8, a header line, comma separated, fields with commas or
quotes quoted and inner quotes doubled, NULL written as an empty field.

Columns are bound to the staging schema by header name, case ignored and in any
order. Files are grouped by their header so each group is one parallel,
splittable CSV scan. Files of one folder may have different headers.
Every value is read as text, byte for byte (no trimming), and a row with too
many or too few fields fails the read.
"""

from __future__ import annotations

import csv
import functools
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


class ExtractError(ValueError):
    """An extract file cannot be bound to its staging schema."""


def read_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The header of every file at ``path``, a file or a folder.

    Only the first line of each file is read, however long the file is. Files without a
    line hold no rows and are left out.
    """
    first = {file: _first_line(spark, file) for file in sorted(spark.read.text(path).inputFiles())}
    headers = {unquote(file): next(csv.reader([line]), [""]) for file, line in first.items() if line is not None}
    if not headers:
        raise ExtractError(f"{path}: empty file, no header line")
    return headers


def _first_line(spark: SparkSession, file: str) -> str | None:
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = place.getFileSystem(conf).open(place)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(place)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        line = jvm.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()
    return line and line.removeprefix("\ufeff")


def bind_header(header: list[str], columns: list[str], path: str,
                require_all: bool = False) -> list[str]:
    """Staging names of the header's fields, in file order."""
    by_lower = {c.lower(): c for c in columns}
    bound = []
    for name in header:
        key = name.strip().lower()
        if key not in by_lower:
            raise ExtractError(f"{path}: unknown column {name!r}")
        bound.append(by_lower[key])
    if len(set(bound)) != len(bound):
        raise ExtractError(f"{path}: repeated column in header {header}")
    if require_all and bound != columns:
        raise ExtractError(f"{path}: header {header} differs from {columns}")
    return bound


def read_extract(spark: SparkSession, paths: str | list[str], columns: list[str],
                 require_all: bool = False) -> DataFrame:
    """Text rows of one or more CSV files bound to ``columns`` by header name.

    Columns missing from a file are NULL; an unknown column raises
    ``ExtractError`` before any row is read. With ``require_all`` each file's header
    must be ``columns``, in that order.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        for file, header in read_headers(spark, path).items():
            bound = tuple(bind_header(header, columns, file, require_all))
            groups.setdefault(bound, []).append(file)
    frames = []
    for bound, group in groups.items():
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in bound])
        df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(group)
        frames.append(df.select(*[F.col(c) if c in bound else
                                  F.lit(None).cast("string").alias(c) for c in columns]))
    return functools.reduce(DataFrame.unionByName, frames)


def write_extract(df: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header, in the format ``read_extract`` reads."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "enforceSchema")}
    options["quoteAll"] = "false"
    df.select(*[F.col(c).cast("string") for c in df.columns]) \
        .write.options(**options).mode("errorifexists").csv(path)
