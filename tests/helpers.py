"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["sensor_readings", "sensor_lines", "sensor_records", "text_lines", "number_lines",
          "letter_lines", "user_rows", "user_snapshot", "sensor_snapshot"]

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(sql: str, base: str, columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def assert_same_rows(got, want, limit: int = 5):
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return
    missing = list((cw - cg).elements())[:limit]
    extra = list((cg - cw).elements())[:limit]
    raise AssertionError(
        f"rows differ: got {len(got)}, want {len(want)}\n"
        f"missing (first {limit}): {missing}\nextra (first {limit}): {extra}")
