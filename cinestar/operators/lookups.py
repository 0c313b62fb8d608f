"""Lookup joins of the warehouse loads.

Every join of the loads is an equi-join against a lookup table:

* ``pick_one``: keep one lookup row per key under an explicit ranking, so a
  left join to it never adds rows.
* ``distinct_rows``: drop repeats without holding a whole file in one task's memory.
* ``highest_key``: swap a business key for the highest surrogate key stored
  under it.
* ``join_in_slices``: deal the rows of a key that has very many over several tasks.
* ``join_null_safe``: key equality where NULL equals NULL.
* ``first_miss``: name the first of several lookups that found nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestar.session import stored_once

#: A key with more rows than this is joined in slices.
SLICE_ROWS = 250_000


def pick_one(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row ranked first by ``order``.

    Rows with a NULL key are dropped, since they can never match a probe.
    Equal rows do not change the pick. Spark plans the ``row_number() = 1``
    filter as a window group limit, which already trims each input partition
    to one row per key before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(*order)
    return present.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df.distinct()`` for landed tables.

    A landed file can be a single block that one task has to read. Its rows are
    dealt over all tasks before they are compared, so that task only passes them on.
    """
    return df.repartition(*df.columns).distinct()


def highest_key(dim: DataFrame, bk: str, pk: str) -> DataFrame:
    """(bk, pk): the highest surrogate key stored under each business key.

    An aggregate, so each map task already reduces its rows to one per key.
    """
    return dim.where(F.col(bk).isNotNull()).groupBy(bk).agg(F.max(pk).alias(pk))


def join_in_slices(rows: DataFrame, lookup: DataFrame, key: str, source: DataFrame, most: int = SLICE_ROWS) -> DataFrame:
    """Inner join of ``rows`` with a ``lookup`` that has few rows per ``key``.

    A key with more than ``most`` rows in ``source``, the table that ``rows`` come
    from, has them dealt over slices, and its lookup rows are repeated for each. So
    no task gets more of a key than that, however its rows compress. The rows of
    ``source`` are dealt by all its columns before keys are counted, as in ``distinct_rows``.
    """
    heavy = source.repartition(*source.columns).groupBy(key).agg(F.ceil(F.count("*") / most).cast("int").alias("_slices")).where("_slices > 1")
    heavy = stored_once(heavy, "heavy_keys")
    slices = F.coalesce("_slices", F.lit(1))
    dealt = rows.join(heavy, key, "left").withColumn("_slice", F.pmod(F.xxhash64(*rows.columns), slices).cast("int")).drop("_slices")
    repeated = lookup.join(heavy, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("_slices")
    return dealt.join(repeated, [key, "_slice"]).drop("_slice")


def join_null_safe(main: DataFrame, lookup: DataFrame, main_key: str, lookup_key: str, how: str = "left") -> DataFrame:
    """Join where keys are equal or both NULL (``<=>``)."""
    return main.join(lookup, main[main_key].eqNullSafe(lookup[lookup_key]), how)


def first_miss(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check (name, missing) whose condition holds, else NULL."""
    expr = F.lit(None).cast("string")
    for name, missing in reversed(list(checks)):
        expr = F.when(missing, F.lit(name)).otherwise(expr)
    return expr
