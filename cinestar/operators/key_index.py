"""An index of stored business keys, in buckets by their hash.

It tells which entities of a new batch are stored already, and whether their rows
have changed, without reading the stored tables: of the index only the buckets
that new keys fall into are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fixed for good, since stored indexes rely on it.
BUCKETS = 16


def row_digest(columns: Sequence[str]) -> Column:
    """A fingerprint of the columns' values; NULL is a value of its own in each."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def index_rows(rows: DataFrame, target: str, key: str, digest: str = "row_digest") -> DataFrame:
    """Index entries of ``rows``: target, business_key, digest, rows and bucket."""
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("business_key"), F.col(digest).alias("digest")).agg(F.count("*").alias("rows"))
        .select(F.lit(target).alias("target"), "*", F.pmod(F.xxhash64("business_key"), F.lit(BUCKETS)).cast("int").alias("bucket"))
    )


def repeated_keys(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys with index entries in both ``new`` and ``stored``: target,
    business_key, stored_rows, new_rows, and ``changed``, whether one side has a
    row that the other lacks."""
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    sides = stored.where(F.col("bucket").isin(touched)).withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    rows = lambda is_new: F.coalesce(F.sum(F.when(F.col("is_new") == is_new, F.col("rows"))), F.lit(0))
    return (
        sides.groupBy("target", "business_key", "digest").agg(rows(False).alias("stored"), rows(True).alias("added"))
        .groupBy("target", "business_key").agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("added").alias("new_rows"),
            F.max((F.col("stored") == 0) | (F.col("added") == 0)).alias("changed"),
        )
        .where("stored_rows > 0 and new_rows > 0")
    )
