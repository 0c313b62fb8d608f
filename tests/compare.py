"""Row-for-row comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from cinestar.plans.oracle import job_sql

TABLES = (
    "movie", "person", "production_company", "movie_cast", "movie_crew", "movie_genres",
    "movie_company", "movie_languages", "production_country", "ref_feed", "calendar_sheet", "meta_data",
)


def duckdb_result(source_dir: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.sql(job_sql(name)).df()


def _norm(v):
    """Plain Python values: numpy scalars unwrapped, NaN as NULL, times as ISO text."""
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def _num_key(x: float | int) -> float:
    """Exact for whole numbers, rounded otherwise, so float noise never reorders rows."""
    if isinstance(x, int) or float(x).is_integer():
        return float(x)
    return float(f"{x:.6g}")


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (x is None, "num" if isinstance(x, (int, float)) and not isinstance(x, bool) else type(x).__name__,
         _num_key(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else (x if x is not None else 0))
        for x in row
    )


def _same(x, y) -> bool:
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df: DataFrame, expected: pd.DataFrame, ignore: tuple[str, ...] = ()) -> None:
    got = spark_df.toPandas()
    columns = [c for c in spark_df.columns if c not in ignore]
    assert list(expected.columns)[: len(spark_df.columns)] == spark_df.columns or set(columns) <= set(expected.columns), (
        f"columns differ: {spark_df.columns} vs {list(expected.columns)}"
    )
    a, b = _rows(got, columns), _rows(expected, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), f"first difference:\n spark {x}\n sql   {y}"
