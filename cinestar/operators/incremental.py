"""Incremental extraction by change-time marks.

Each landed table has a mark: the latest change time already extracted. A
run fixes its upper bound ``run_time`` before reading, extracts the rows with
``mark < indate <= run_time`` (NULL change times never qualify; a missing or
NULL mark means no lower bound), and commits the new marks only after the
data it extracted is safely written. Successive deltas are disjoint and their
union is the one delta over the combined interval.

Marks are a handful of rows, one per table, so they are read to the driver
and turned into literal predicates that reach the Parquet (or JDBC) scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.schemas import MARK_NAMES


def marks_by_name(marks: DataFrame | None) -> dict[str, dt.datetime | None]:
    """The marks table (tablename, lastdate) as a dict; small by construction."""
    if marks is None:
        return {}
    return {r["tablename"]: r["lastdate"] for r in marks.select("tablename", "lastdate").collect()}


def ntz_literal(ts: dt.datetime) -> F.Column:
    """A timestamp-without-zone literal built from text, so neither the
    driver's nor the session's time zone can shift it."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def delta(df: DataFrame, low: dt.datetime | None, high: dt.datetime | None, ts_col: str = "indate") -> DataFrame:
    """Rows with ``low < ts <= high``; a NULL bound is open, NULL ts never passes."""
    cond = F.col(ts_col).isNotNull()
    if low is not None:
        cond = cond & (F.col(ts_col) > ntz_literal(low))
    if high is not None:
        cond = cond & (F.col(ts_col) <= ntz_literal(high))
    return df.where(cond)


def latest_change(frames: list[DataFrame], ts_col: str = "indate") -> dt.datetime | None:
    """The latest change time over several tables (one aggregate row)."""
    parts = [f.select(F.max(ts_col).alias("m")) for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(F.max("m").alias("m")).collect()[0]["m"]


def table_stats(tables: dict[str, DataFrame], ts_col: str = "indate") -> DataFrame:
    """Per table: max non-NULL change time, rows, rows with NULL change time."""
    parts = [
        df.agg(
            F.max(ts_col).alias("max_indate"),
            F.count("*").alias("rows"),
            F.sum(F.when(F.col(ts_col).isNull(), 1).otherwise(0)).cast("bigint").alias("null_indate_rows"),
        ).select(F.lit(name).alias("table_name"), "max_indate", "rows",
                 F.coalesce("null_indate_rows", F.lit(0)).cast("bigint").alias("null_indate_rows"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delta_stats(tables: dict[str, DataFrame], marks: dict, run_time, ts_col: str = "indate") -> DataFrame:
    """Per landed table: (tablename = mark name, rows, max_indate) of its delta."""
    parts = []
    for table, df in tables.items():
        name = MARK_NAMES[table]
        d = delta(df, marks.get(name), run_time, ts_col)
        parts.append(d.agg(F.count("*").alias("rows"), F.max(ts_col).alias("max_indate"))
                     .select(F.lit(name).alias("tablename"), "rows", "max_indate"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def advanced_marks(marks: DataFrame, stats: DataFrame) -> DataFrame:
    """New marks: each table's mark moves to its delta's latest change; other
    rows stay; missing rows are added; marks never move backwards."""
    return (
        marks.select("tablename", F.col("lastdate").alias("_old"))
        .join(stats.select("tablename", F.col("max_indate").alias("_new")), "tablename", "full")
        .select("tablename", F.greatest("_old", "_new").alias("lastdate"))
    )
