"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("game_log", "scoreboard", "line_scores", "forecasts", "teams", "seasons")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NA:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, float)
                 else (False, "f", round(v, 6)) for v in row)


def same_rows(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(spark_rows) != len(sql_rows):
        return False, f"row counts differ: spark {len(spark_rows)} sql {len(sql_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if x is not y:
                    return False, f"null mismatch: {ra} vs {rb}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12):
                    return False, f"value mismatch: {ra} vs {rb}"
            elif hasattr(x, "date") and hasattr(y, "date") and type(x) is not type(y):
                if str(x)[:10] != str(y)[:10]:
                    return False, f"date mismatch: {ra} vs {rb}"
            elif x != y:
                return False, f"value mismatch: {ra} vs {rb}"
    return True, ""


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> tuple[bool, str]:
    """Run both sides and compare as bags of rows (column order as in the Spark result)."""
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    if list(spark_df.columns) != names:
        return False, f"columns differ: {spark_df.columns} vs {names}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    return same_rows(got, expected, rel)
