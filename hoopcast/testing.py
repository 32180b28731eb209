"""Comparing a Spark result with the same result stated in SQL.

Used by the test-suite: the SQL runs in DuckDB over the same Parquet tables,
registered as views under their table names, and both results are compared as
multisets of rows with doubles rounded.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

from pyspark.sql import DataFrame

TABLES = ["game_results", "team_boxscores", "game_schedule", "tourney_seeds", "tourney_slots", "prediction_log"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm(float(v), digits)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare_with_sql(df: DataFrame, sql: str, tables_dir: str, digits: int = 6) -> None:
    """Raise AssertionError unless ``df`` and ``sql`` give the same columns and
    the same multiset of rows."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = normalized([tuple(r) for r in df.collect()], digits)
    want = normalized(expected, digits)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
