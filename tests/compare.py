"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("station_pages", "archive_rows", "archive_listing", "latest_responses", "sensor_messages")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits) + 0.0
    return v


def normalize(rows, digits: int = 6, json_cols: tuple[int, ...] = ()) -> Counter:
    out = Counter()
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            if i in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v, digits))
        out[tuple(vals)] += 1
    return out


def _float_free(row: tuple) -> tuple:
    return tuple(v for v in row if not isinstance(v, float))


def _close(extra: Counter, missing: Counter, rel: float = 1e-9, abs_tol: float = 2e-6) -> bool:
    """True when the leftover rows pair up by their non-float fields with floats within tolerance."""
    left = sorted(extra.elements(), key=lambda r: (repr(_float_free(r)), repr(r)))
    right = sorted(missing.elements(), key=lambda r: (repr(_float_free(r)), repr(r)))
    if len(left) != len(right):
        return False
    for a, b in zip(left, right):
        if _float_free(a) != _float_free(b) or len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif x != y:
                return False
    return True


def diff(spark_df: DataFrame, root: str, sql: str, digits: int = 6, json_columns: tuple[str, ...] = ()) -> str:
    """Empty string when equal as multisets, else a short description of the difference."""
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    idx = tuple(i for i, c in enumerate(got_cols) if c in json_columns)
    got = normalize([tuple(r) for r in spark_df.collect()], digits, idx)
    exp = normalize(expected, digits, idx)
    if got == exp:
        return ""
    extra, missing = got - exp, exp - got
    if _close(extra, missing):
        return ""
    return (
        f"rows spark={sum(got.values())} sql={sum(exp.values())}; "
        f"only in spark {sum(extra.values())}: {list(extra)[:3]}; only in sql {sum(missing.values())}: {list(missing)[:3]}"
    )
