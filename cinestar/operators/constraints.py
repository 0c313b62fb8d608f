"""Integrity checks that the warehouse declares: keys, references, lengths.

Each check returns the violating rows as a DataFrame instead of failing a
write, so a load can quarantine them and go on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.functions.text import first_over_length


def duplicate_keys(df: DataFrame, key: str, distinct_cols: Sequence[str] | None = None) -> DataFrame:
    """Keys that are NULL or occur in more than one row.

    Output: key_value, rows (rows with that key) and distinct_rows (distinct
    values of ``distinct_cols``, default all columns, among them). Counting
    distinct rows is a two-level aggregate, so a hot key is pre-combined on
    every map task before the shuffle.
    """
    cols = list(distinct_cols or df.columns)
    per_row = df.groupBy(key, *[c for c in cols if c != key]).agg(F.count("*").alias("_n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
        .select(F.col(key).alias("key_value"), "rows", "distinct_rows")
    )


def orphan_values(refs: DataFrame, parents: DataFrame) -> DataFrame:
    """Reference values without a parent row; NULL passes.

    ``refs``: (table_name, column_name, parent, value) one row per referencing
    row. ``parents``: (parent, value). Rows are counted per value first, so
    the anti join only sees one row per distinct reference.
    """
    counted = (
        refs.where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "parent", "value")
        .agg(F.count("*").alias("rows"))
    )
    return counted.join(parents.distinct(), ["parent", "value"], "left_anti").select(
        "table_name", "column_name", "value", "rows"
    )


def suspect_blocks(refs: DataFrame, parents: DataFrame) -> DataFrame:
    """(parent, block) of the blocks of 64 neighbouring keys in which a parent key
    repeats or is NULL, or a reference has no parent row.

    ``refs`` and ``parents`` have parent and value, a whole number. A block is one
    number with a bit for each key, so dense keys take little memory to compare.
    """
    bits = F.bit_or(F.expr("shiftleft(1L, cast(value & 63 as int))"))
    held = parents.groupBy("parent", key_block("value").alias("block")).agg(F.count("*").alias("rows"), bits.alias("held"))
    asked = refs.where("value is not null").groupBy("parent", key_block("value").alias("block")).agg(bits.alias("asked"))
    return held.join(asked, ["parent", "block"], "full").where(
        "rows > coalesce(bit_count(held), 0) or (asked & ~coalesce(held, 0L)) <> 0"
    ).select("parent", "block")


def key_block(value: str) -> Column:
    """The block that ``suspect_blocks`` puts a key into."""
    return F.coalesce(F.shiftright(value, 6), F.lit(-1).cast("bigint"))


def split_over_length(df: DataFrame, limits: Sequence[tuple[str, int]]) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): rejected rows carry ``reason``, the first column in
    ``limits`` order whose text is longer than its limit."""
    tagged = df.withColumn("_reason", first_over_length(limits))
    kept = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return kept, rejected
