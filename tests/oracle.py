"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "readings",
    "reading_lines",
    "delivery_files",
    "load_log",
    "ingest_marks",
    "calibration_params",
    "sensor_registry",
    "file_schemas",
    "csv_uploads",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    """A sortable, comparable form of one value."""
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (list, tuple)):
        return (3, tuple(norm(x) for x in v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (7, v.isoformat())
    return (6, str(v))


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(sql: str, data_dir: str, columns) -> list[tuple]:
    names, rows = duckdb_result(sql, data_dir)
    idx = [names.index(c) for c in columns]
    return sorted(tuple(norm(r[i]) for i in idx) for r in rows)


def _rounded(row: tuple) -> tuple:
    return tuple((2, round(v[1], 6)) if v[0] == 2 else v for v in row)


def close_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets, doubles within 1e-6 absolute or ``rel`` relative."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    a, b = sorted(_rounded(r) for r in a), sorted(_rounded(r) for r in b)
    for i, (x, y) in enumerate(zip(a, b)):
        if x == y:
            continue
        for u, v in zip(x, y):
            if u == v:
                continue
            if u[0] == 2 and v[0] == 2 and math.isclose(u[1], v[1], rel_tol=rel, abs_tol=2e-6):
                continue
            return False, f"row {i} differs: {x} vs {y}"
    return True, ""
