"""Current and historical versions of change rows.

Landed entity tables keep every delivered version of a row with its change
time. The current version of a key is its row with the latest change time,
NULL counting as older than any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tiebreak(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """A total order over the remaining columns, so ties resolve the same way
    on every run and every merge order."""
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in exclude]


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, ts_col: str = "indate") -> DataFrame:
    """One row per key: the row with the latest ``ts_col`` (NULL oldest).

    Rows tied on the latest time are distinct versions; the whole-row order
    picks one of them deterministically. Rows are dealt by key before they are
    sorted: keys have few versions, while a landed file can be a single block that
    one task has to read, and would have to sort in its memory.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [F.col(ts_col).desc_nulls_last(), *_tiebreak(df, [*keys, ts_col])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.repartition(*keys).withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def version_history(df: DataFrame, key: str, ts_col: str = "indate") -> DataFrame:
    """Every distinct version with the interval during which it was current.

    Versions are distinct rows with a non-NULL change time. ``valid_from`` is
    the version's time, ``valid_to`` the smallest later time of the same key
    (NULL if none) and ``is_current`` marks open intervals. Distinct rows that
    share a time share an interval.
    """
    versions = df.where(F.col(ts_col).isNotNull()).distinct()
    times = versions.select(key, ts_col).distinct()
    w = Window.partitionBy(key).orderBy(ts_col)
    spans = times.select(
        key,
        F.col(ts_col).alias("valid_from"),
        F.lead(ts_col).over(w).alias("valid_to"),
    )
    return (
        versions.withColumnRenamed(ts_col, "valid_from")
        .join(spans, [key, "valid_from"], "inner")
        .select(
            *[c for c in df.columns if c != ts_col],
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
