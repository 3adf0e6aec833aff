"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = (
    "intent_catalog",
    "model_roster",
    "route_rules",
    "intent_samples",
    "gen_calls",
    "verify_calls",
    "result_rows",
    "ledger_lines",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_equal(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, con, sql: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if not rows_equal(g, w):
            problems.append(f"got {g!r}\n   want {w!r}")
            if len(problems) > 5:
                break
    return problems
