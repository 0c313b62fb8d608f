"""Extraction-mark jobs: high-water marks, deltas and advanced marks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.operators.incremental import (
    advanced_marks,
    delta,
    delta_stats,
    latest_change,
    marks_by_name,
    table_stats,
)
from cinestar.schemas import LANDED_TABLES, MARK_NAMES, OTHER_SCHEMAS
from cinestar.session import new_work_dir
from cinestar.sinks.tables import CommittedVersions
from cinestar.sources.landed import SourceTables, load_sources


def _landed(src: SourceTables) -> dict[str, DataFrame]:
    return {t: src[t] for t in LANDED_TABLES}


def cast_delta(src: SourceTables, run_time: dt.datetime | None = None) -> DataFrame:
    """movie_cast rows with mark < indate <= run_time (run_time defaults to the
    latest change in movie_cast; a missing or NULL mark is no lower bound)."""
    marks = marks_by_name(src["meta_data"])
    cast = src["movie_cast"]
    if run_time is None:
        run_time = latest_change([cast])
    if run_time is None:
        return cast.limit(0)
    return delta(cast, marks.get(MARK_NAMES["movie_cast"]), run_time)


def marks_after_run(src: SourceTables, run_time: dt.datetime | None = None) -> DataFrame:
    tables = _landed(src)
    marks_df = src["meta_data"]
    marks = marks_by_name(marks_df)
    if run_time is None:
        run_time = latest_change(list(tables.values()))
    stats = delta_stats(tables, marks, run_time)
    return advanced_marks(marks_df, stats)


def feeds_with_changes(src: SourceTables, run_time: dt.datetime | None = None) -> DataFrame:
    tables = _landed(src)
    marks = marks_by_name(src["meta_data"])
    if run_time is None:
        run_time = latest_change(list(tables.values()))
    return delta_stats(tables, marks, run_time).where(F.col("rows") > 0)


# ---------------------------------------------------------------- jobs


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_stats(_landed(load_sources(spark, source_dir)))


def extract_cast_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    return cast_delta(load_sources(spark, source_dir))


def advance_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the marks after a run as one new version of the marks table and read it back."""
    table = CommittedVersions(spark, new_work_dir(spark, "marks"), OTHER_SCHEMAS["meta_data"])
    table.commit(marks_after_run(load_sources(spark, source_dir)))
    return table.latest()


def changed_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds_with_changes(load_sources(spark, source_dir))
