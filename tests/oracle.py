"""Helpers to compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(tables: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        # Rounded twice, so that values half-way between two digits do not part on their last bit.
        return round(round(v, 12), places) + 0.0
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), places) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), repr(_norm(x, places))) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, places: int = 6):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, places: int = 6):
    cur = con.execute(sql)
    rows = cur.fetchall()
    return sorted((tuple(_norm(x, places) for x in r) for r in rows), key=repr)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    if isinstance(x, str) and isinstance(y, str) and x.startswith("'") and y.startswith("'"):
        return x == y
    if isinstance(x, str) and isinstance(y, str):
        try:
            return _close(float(x), float(y))
        except ValueError:
            return x == y
    return x == y


def same_rows(a, b) -> bool:
    """Multiset equality of normalized rows, floats compared with tolerance."""
    if len(a) != len(b):
        return False
    if a == b:
        return True
    coarse = lambda r: repr(tuple(_norm(x, 3) if isinstance(x, float) else x for x in r))
    a2, b2 = sorted(a, key=coarse), sorted(b, key=coarse)
    return all(_close(x, y) for x, y in zip(a2, b2))


def diff(a, b, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark-only {len(a) - len(set(a) & sb)}: {only_a}\nsql-only: {only_b}"
