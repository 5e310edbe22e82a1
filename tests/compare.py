"""Comparing a Spark result with DuckDB SQL of its expected result over the same Parquet tables.

Both sides are compared as Python values (ints, Decimals, dates, UTC
instants, strings, booleans), so no float conversion blurs a difference.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable form of one value; timestamps become naive UTC, decimals canonical text."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, Decimal):
        return ("num", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, float):
        return ("float", round(v, 6))
    return ("v", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_values(df) -> tuple[list[str], list[tuple]]:
    """Collect a Spark result; timestamps are read as epoch microseconds so the driver's zone plays no part."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    rows = []
    for r in df.select(*cols).collect():
        out = []
        for name, v in zip(df.columns, r):
            if name in ts_cols and v is not None:
                v = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=v)
            out.append(v)
        rows.append(tuple(out))
    return list(df.columns), rows


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    """The Spark DataFrame holds exactly the rows (and column names) the SQL returns."""
    e_cols, e_rows = duckdb_result(folder, sql)
    a_cols, a_rows = spark_values(df)
    assert a_cols == e_cols, (a_cols, e_cols)
    a = [tuple(norm(v) if v is not None else None for v in r) for r in a_rows]
    e = [tuple(norm(v) if v is not None else None for v in r) for r in e_rows]
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    assert len(a) == len(e), (len(a), len(e))
    mismatch = [(x, y) for x, y in zip(a, e) if x != y]
    assert not mismatch, mismatch[:3]
