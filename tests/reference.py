"""Run reference SQL in DuckDB over the staged tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["socios", "subscriptions", "payments", "settlements", "planes",
          "organizaciones", "metodos_pago", "psp", "captadores", "socio_snapshots",
          "pagos_entrantes"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if name == "pagos_entrantes":
            con.execute(f"CREATE VIEW {name} AS SELECT * REPLACE "
                        f"(CAST(extraido_en AS TIMESTAMP) AS extraido_en) "
                        f"FROM read_parquet('{path}')")
        else:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("d", decimal.Decimal(v))
    return ("v", v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, con, sql: str) -> None:
    """The DataFrame and the SQL give the same columns and the same rows as a multiset."""
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    a, b = multiset(got), multiset(expected)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}")
