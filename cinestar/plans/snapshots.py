"""Keyed snapshots of the landed entities and the movie version history.

The landed tables keep every delivery; these jobs merge change rows into
tables keyed by business key, as a warehouse that needs "the current row"
(or every row with its validity interval) keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.operators.merge import KeyedSnapshot
from cinestar.operators.versions import version_history
from cinestar.schemas import LANDED_SCHEMAS
from cinestar.session import new_work_dir
from cinestar.sources.landed import load_sources

LINK_SET_DDL = (
    "movie_id bigint, company_id bigint, deliveries bigint, "
    "first_indate timestamp_ntz, last_indate timestamp_ntz"
)


def _halves(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split change rows into two batches by a hash of the whole row."""
    h = F.pmod(F.xxhash64(*df.columns), F.lit(2))
    return df.where(h == 0), df.where(h == 1)


def upsert_snapshot(spark: SparkSession, source_dir: str, table: str, key: str) -> DataFrame:
    """Merge the table's change rows into an empty snapshot in two batches,
    then merge the first batch again (a rerun, which changes nothing)."""
    snap = KeyedSnapshot(spark, new_work_dir(spark, f"{table}_snapshot"), [key], LANDED_SCHEMAS[table])
    first, second = _halves(load_sources(spark, source_dir)[table])
    for batch in (second, first, first):
        snap.merge(batch)
    return snap.read()


def combine_link_sets(df: DataFrame) -> DataFrame:
    """Merge per-pair delivery summaries: counts add, the time span widens."""
    return df.groupBy("movie_id", "company_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first_indate").alias("first_indate"),
        F.max("last_indate").alias("last_indate"),
    )


def summarize_links(rows: DataFrame) -> DataFrame:
    """Change rows of movie_company to one delivery summary per pair."""
    return combine_link_sets(
        rows.where(F.col("movie_id").isNotNull() & F.col("company_id").isNotNull()).select(
            "movie_id", "company_id", F.lit(1).cast("bigint").alias("deliveries"),
            F.col("indate").alias("first_indate"), F.col("indate").alias("last_indate"),
        )
    )


# ---------------------------------------------------------------- jobs


def upsert_movie_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return upsert_snapshot(spark, source_dir, "movie", "movie_id")


def upsert_person_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return upsert_snapshot(spark, source_dir, "person", "person_id")


def merge_movie_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """movie_company change rows merged, in two batches, into a keyed link set.

    The first batch is merged again at the end; its id makes that change nothing.
    """
    links = KeyedSnapshot(
        spark, new_work_dir(spark, "movie_company_links"), ["movie_id", "company_id"], LINK_SET_DDL,
        combine=combine_link_sets,
    )
    first, second = _halves(load_sources(spark, source_dir)["movie_company"])
    for name, batch in (("first", first), ("second", second), ("first", first)):
        links.merge(summarize_links(batch), name)
    return links.read()


def movie_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return version_history(load_sources(spark, source_dir)["movie"], "movie_id")
