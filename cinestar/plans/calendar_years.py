"""Calendar days that the workbook lacks, and the facts lost for want of them.

The workbook covers some decades only. A film released outside them, or on a day
that was rejected, resolves to no date and so has no fact. Extending completes the
date dimension for every year with a release and moves the combinations that
failed on such a day alone from the unresolved ones to the fact. Both tables come
into force in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.plans.loads import EXTENDED, Warehouse, loaded_warehouse
from cinestar.plans.reconcile import COMBINATION_DDL
from cinestar.plans.warehouse import StarBuild, table_columns
from cinestar.session import stored_once


def missing_days(release_dates: DataFrame, datedim: DataFrame) -> DataFrame:
    """Rows for the days without one, in the years of ``release_date``.

    A stored row that has the day's key but no date is completed: its own values
    stay. A day whose key is stored with another date is left out.
    """
    first = F.make_date("date_year", F.lit(1), F.lit(1))
    last = F.make_date("date_year", F.lit(12), F.lit(31))
    days = (
        release_dates.where("release_date is not null").select(F.year("release_date").alias("date_year")).distinct()
        .select(F.explode(F.sequence(first, last)).alias("date_date"))
        .join(datedim.select("date_date"), "date_date", "left_anti")
        .select(
            (F.year("date_date") * 10000 + F.month("date_date") * 100 + F.dayofmonth("date_date")).alias("date_pk"),
            "date_date",
            F.year("date_date").alias("date_year"),
            F.quarter("date_date").alias("date_quarter"),
            F.month("date_date").alias("date_month_num"),
            F.date_format("date_date", "MMMM").alias("date_month_name"),
        )
    )
    columns = table_columns("datedim")
    stored = datedim.select("date_pk", *[F.col(c).alias(f"stored_{c}") for c in columns if c != "date_pk"])
    return days.join(stored, "date_pk", "left").where("stored_date_date is null").select(
        "date_pk", *[F.coalesce(f"stored_{c}", c).alias(c) for c in columns if c != "date_pk"]
    )


def extend_dates(wh: Warehouse) -> DataFrame:
    """Add the missing days and the facts they allow; returns date_year, days,
    movies and facts gained of each year that got days.

    Stored facts stay as they are, and without a missing day nothing is written.
    """
    load = wh.tables.load()
    batch = f"d{load.after:06d}"
    datedim = load.read("datedim")
    days = stored_once(missing_days(StarBuild(wh.src).current_movies, datedim), "missing_days")
    for old in load.batches("datedim"):
        rows = load.read("datedim", [old])
        if not rows.join(days, "date_pk", "left_semi").isEmpty():
            load.write("datedim", rows.join(days, "date_pk", "left_anti"), old)
    unresolved = load.read("unresolved_facts", ddl=COMBINATION_DDL)
    gained = F.col("reason").eqNullSafe("date") & F.col("new_date").isNotNull()
    rows = unresolved.join(
        days.select(F.col("date_date").alias("release_date"), F.col("date_pk").alias("new_date")), "release_date", "left"
    ).select(
        *[c for c in unresolved.columns if c not in ("reason", "date_sk")],
        F.when(~gained, F.col("reason")).alias("reason"),
        F.when(gained, F.col("new_date")).otherwise(F.col("date_sk")).alias("date_sk"),
    )
    if load.write("datedim", days, batch)["rows"]:
        load.drop("unresolved_facts")
        load.write_split(rows, F.col("reason").isNull(), ("moviesfact", "unresolved_facts"), batch)
        wh.landed.update()
        wh.commit_control(load, EXTENDED, [batch])
    facts = wh.tables.load().read("moviesfact", [batch], COMBINATION_DDL)
    by_year = facts.groupBy(F.year("release_date").alias("date_year")).agg(
        F.count_distinct("movie_id").alias("movies"), F.count("*").alias("facts")
    )
    return (
        days.groupBy(F.year("date_date").alias("date_year")).agg(F.count("*").alias("days"))
        .join(by_year, "date_year", "left").fillna(0, ["movies", "facts"])
    )


def extend_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extend the calendar of a fully loaded warehouse; days, movies and facts gained per year."""
    return extend_dates(loaded_warehouse(spark, source_dir))
