"""Aggregates that count an entity once per group.

The movies fact repeats a movie's measures on every cast credit x company
row, so a plain ``sum(revenue)`` overcounts. These helpers first reduce the
input to one row per (group, entity) and only then aggregate, for plain
groups as well as for cubes, rollups and other grouping sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once_per_entity(
    df: DataFrame,
    groups: Sequence[str],
    entity: str,
    value: str,
    rows: str | None = None,
) -> DataFrame:
    """Per group: ``movies`` (distinct entities), ``revenue`` (each entity's
    value once) and ``revenue_fact_sum`` (the plain sum over input rows, each
    taken ``rows`` times where that column is given).

    The first aggregate runs on (group, entity); partial aggregation on every
    map task collapses a hot entity's many rows before the shuffle.
    """
    per_entity = df.groupBy(*groups, entity).agg(
        F.max(value).alias("_once"),
        F.sum(F.col(value) * F.col(rows) if rows else F.col(value)).alias("_all"),
    )
    return per_entity.groupBy(*groups).agg(
        F.count("*").alias("movies"),
        F.sum("_once").alias("revenue"),
        F.sum("_all").alias("revenue_fact_sum"),
    )


def grouping_sets_once_per_entity(
    df: DataFrame,
    dims: Sequence[str],
    sets: Sequence[Sequence[str]],
    entity: str,
    measures: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Grouping sets over ``dims`` where each entity counts once per cell.

    Step 1 keeps one row per (dims, entity, measures); step 2 groups by every
    requested set with the entity added, so each (cell, entity) is one row and
    ``grouping(d)`` tells a rolled-up NULL from a NULL value; step 3 applies
    ``aggregates`` per cell. ``_g_<dim>`` columns carry the grouping bits.
    """
    distinct_rows = df.select(*dims, entity, *measures).distinct()
    per_cell_entity = distinct_rows.groupingSets(
        [[*s, entity] for s in sets], *dims, entity
    ).agg(
        *[F.max(m).alias(m) for m in measures],
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    return per_cell_entity.groupBy(*dims, *[f"_g_{d}" for d in dims]).agg(*aggregates)
