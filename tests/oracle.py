"""Order-insensitive comparison of a Spark result with SQL run by DuckDB
over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 7):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return norm(float(v), digits)
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=7):
    return sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, digits=7):
    return sorted((tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def compare(df, con, sql, digits=7):
    """Return None when equal, else a short description of the difference."""
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:3]
    missing = [r for r in want if r not in gs][:3]
    return f"rows {len(got)} vs {len(want)}; extra {extra}; missing {missing}"


_DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean",
               "DATE": "date", "TIMESTAMP": "timestamp_ntz"}


def duck_type(t) -> str:
    """DuckDB result type in Spark's ``simpleString`` spelling."""
    t = str(t)
    if t.endswith("[]"):
        return f"array<{duck_type(t[:-2])}>"
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return _DUCK_TYPES.get(t, t)


def schema_diff(df, con, sql):
    rel = con.sql(sql)
    want = [(c, duck_type(t)) for c, t in zip(rel.columns, rel.types)]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return None if want == got else f"{got} vs {want}"
