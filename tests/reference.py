"""Run reference SQL in DuckDB over the stored tables and compare with Spark rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("ledger_lines", "label_decisions", "model_runs", "scorer_outputs", "wordpiece_vocab")


def run_reference(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.isdir(path):
            path += "/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _plain(value):
    """Spark and DuckDB values as comparable plain Python values."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(_plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, float):
        return value
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, tuple):
        return (1, tuple(_sort_key(v) for v in value))
    if isinstance(value, bool):
        return (3, str(value))
    if isinstance(value, float):
        return (2, round(value, 6))
    if isinstance(value, (int, Decimal)):
        return (2, value)
    return (3, str(value))


def _same(a, b, rel: float, path: str, problems: list) -> None:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) != len(b):
            problems.append(f"{path}: length {len(a)} != {len(b)}")
            return
        for i, (x, y) in enumerate(zip(a, b)):
            _same(x, y, rel, f"{path}[{i}]", problems)
        return
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12):
            problems.append(f"{path}: {a!r} != {b!r}")
        return
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        if a is None or b is None or Decimal(a) != Decimal(b):
            problems.append(f"{path}: {a!r} != {b!r}")
        return
    if a != b:
        problems.append(f"{path}: {a!r} != {b!r}")


def compare_rows(spark_rows, ref_rows, rel: float = 1e-9) -> list[str]:
    """Differences between two unordered row sets (empty when they agree)."""
    left = sorted((_plain(r) for r in spark_rows), key=_sort_key)
    right = sorted((_plain(r) for r in ref_rows), key=_sort_key)
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    problems: list[str] = []
    for i, (a, b) in enumerate(zip(left, right)):
        _same(a, b, rel, f"row {i}", problems)
        if len(problems) > 5:
            break
    return problems
