"""Comparison of a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = (
    "students", "tasks", "attempts", "courses", "progress_deltas", "mentor_contacts",
    "communication_log", "test_results", "track_rates", "staff", "course_staff", "staff_contacts", "task_versions",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return float(f"{float(v):.{digits}g}")
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def same_bag(a: list[tuple], b: list[tuple], digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """Equal as multisets of rows, doubles compared with a relative tolerance."""
    na = sorted((tuple(_norm(v, 17) for v in r) for r in a), key=lambda r: repr(tuple(_norm(v, digits) for v in r)))
    nb = sorted((tuple(_norm(v, 17) for v in r) for r in b), key=lambda r: repr(tuple(_norm(v, digits) for v in r)))
    if len(na) == len(nb) and all(_close(x, y, rel) for x, y in zip(na, nb)):
        return True, ""
    ca = Counter(tuple(_norm(v, digits) for v in r) for r in a)
    cb = Counter(tuple(_norm(v, digits) for v in r) for r in b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; reference only {only_b}"
