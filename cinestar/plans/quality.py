"""Data-quality checks on the landed tables and the calendar.

The source declares keys and references but leaves enforcement to its
database; these jobs report the violations as rows so they can be fixed at
the source or quarantined by a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.functions.text import comparable_name
from cinestar.operators.constraints import duplicate_keys, orphan_values
from cinestar.operators.lookups import first_miss
from cinestar.operators.versions import latest_per_key
from cinestar.plans.warehouse import StarBuild, star_build
from cinestar.schemas import ENTITY_KEYS, LANDED_TABLES, LINK_TABLES, SOURCE_TEXT_LIMITS
from cinestar.sources.calendar import CELLS, accepted_calendar
from cinestar.sources.feeds import conform_lookups
from cinestar.sources.landed import SourceTables, load_sources

# Lookup ids in the landed tables and the reference feed that holds them.
FEED_REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("movie_cast", "gender_id", "gender"),
    ("movie_crew", "department_id", "department"),
    ("movie_genres", "genre_id", "genre"),
    ("movie_languages", "language_id", "language"),
    ("movie_languages", "language_role_id", "language_role"),
    ("production_country", "country_id", "country"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_violations(src: SourceTables) -> DataFrame:
    parts = []
    for table, key in ENTITY_KEYS.items():
        parts.append(duplicate_keys(src[table], key).select(F.lit(table).alias("table_name"), "*"))
    calendar = accepted_calendar(src["calendar_sheet"])
    parts.append(
        duplicate_keys(calendar.select("date_pk", *CELLS), "date_pk", CELLS).select(
            F.lit("calendar_sheet").alias("table_name"), "*"
        )
    )
    return _union(parts).select(
        "table_name", F.col("key_value").cast("bigint").alias("key_value"), "rows", "distinct_rows"
    )


def foreign_key_violations(src: SourceTables, lookups: DataFrame) -> DataFrame:
    refs = []
    for table in LINK_TABLES:
        refs.append(src[table].select(
            F.lit(table).alias("table_name"), F.lit("movie_id").alias("column_name"),
            F.lit("movie").alias("parent"), F.col("movie_id").alias("value")))
    for table in ("movie_cast", "movie_crew"):
        refs.append(src[table].select(
            F.lit(table).alias("table_name"), F.lit("person_id").alias("column_name"),
            F.lit("person").alias("parent"), F.col("person_id").alias("value")))
    refs.append(src["movie_company"].select(
        F.lit("movie_company").alias("table_name"), F.lit("company_id").alias("column_name"),
        F.lit("production_company").alias("parent"), F.col("company_id").alias("value")))
    for table, column, feed in FEED_REFERENCES:
        refs.append(src[table].select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(feed).alias("parent"), F.col(column).alias("value")))
    parents = [
        src[table].select(F.lit(table).alias("parent"), F.col(key).alias("value"))
        for table, key in ENTITY_KEYS.items()
    ]
    parents.append(lookups.select(F.col("feed").alias("parent"), F.col("id").alias("value")))
    return orphan_values(_union(refs), _union(parents))


def over_length_text(src: SourceTables) -> DataFrame:
    parts = []
    current: dict[str, DataFrame] = {}
    for table, column, limit in SOURCE_TEXT_LIMITS:
        key = ENTITY_KEYS[table]
        if table not in current:
            current[table] = latest_per_key(src[table], key)
        cur = current[table]
        parts.append(
            cur.where(F.length(column) > limit).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(key).alias("id"),
                F.length(column).alias("length"),
            )
        )
    return _union(parts)


def table_quality(src: SourceTables) -> DataFrame:
    """One line per landed table: rows, exact repeats, NULL change times,
    NULL first ids and links to unknown movies.

    Each table is grouped once by all its columns (NULL equal to NULL); every
    figure is then a sum over the groups, so no cross join of one-row
    aggregates is needed.
    """
    known = src["movie"].select("movie_id").distinct().withColumn("_known", F.lit(True))
    parts = []
    for table in LANDED_TABLES:
        df = src[table]
        first = df.columns[0]
        grouped = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        has_movie = "movie_id" in df.columns and table != "movie"
        if has_movie:
            grouped = grouped.join(known, "movie_id", "left")
            unknown = F.sum(
                F.when(F.col("movie_id").isNotNull() & F.col("_known").isNull(), F.col("_n")).otherwise(0)
            )
        else:
            unknown = F.lit(None).cast("bigint")
        parts.append(
            grouped.agg(
                F.sum("_n").alias("rows"),
                F.count("*").alias("_distinct"),
                F.sum(F.when(F.col("indate").isNull(), F.col("_n")).otherwise(0)).alias("null_indate"),
                F.sum(F.when(F.col(first).isNull(), F.col("_n")).otherwise(0)).alias("null_first_id"),
                unknown.alias("unknown_movie"),
            ).select(
                F.lit(table).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_distinct")).cast("bigint").alias("exact_repeats"),
                F.coalesce(F.col("null_indate"), F.lit(0)).cast("bigint").alias("null_indate"),
                F.coalesce(F.col("null_first_id"), F.lit(0)).cast("bigint").alias("null_first_id"),
                (F.coalesce(F.col("unknown_movie"), F.lit(0)) if has_movie else F.col("unknown_movie"))
                .cast("bigint").alias("unknown_movie"),
            )
        )
    return _union(parts)


def late_links(src: SourceTables) -> DataFrame:
    """Link rows delivered on a later day than their movie's first delivery."""
    first_day = (
        src["movie"].where(F.col("indate").isNotNull())
        .groupBy("movie_id")
        .agg(F.to_date(F.min("indate")).alias("_first_day"))
    )
    links = _union([
        src[t].select(F.lit(t).alias("table_name"), "movie_id", "indate") for t in LINK_TABLES
    ])
    late = (
        links.where(F.col("indate").isNotNull())
        .join(first_day, "movie_id")
        .where(F.to_date("indate") > F.col("_first_day"))
        .groupBy("table_name")
        .agg(F.count("*").alias("late_rows"), F.count_distinct("movie_id").alias("late_movies"))
    )
    tables = links.sparkSession.createDataFrame([(t,) for t in LINK_TABLES], "table_name string")
    return tables.join(late, "table_name", "left").select(
        "table_name",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce("late_movies", F.lit(0)).cast("bigint").alias("late_movies"),
    )


def unlisted_movies(build: StarBuild) -> DataFrame:
    """Current movies without a fact row, with the first key that keeps them out.

    A movie has a fact row when it, its release date, one of its cast and one of
    its companies have keys, so the fact itself needn't be built.
    """
    def movies_with(link: str, key: str, dim: DataFrame, bk: str) -> DataFrame:
        known = dim.select(F.col(bk).alias(key)).distinct()
        return build.sources[link].select("movie_id", key).distinct().join(known, key, "left_semi").select("movie_id").distinct()

    movies = build.current_movies.select("movie_id", "title", "revenue", "release_date")
    parts = [
        ("movie", build.moviedim.select(F.col("movie_bk").alias("movie_id")).distinct(), "movie_id"),
        ("person", movies_with("movie_cast", "person_id", build.persondim, "person_bk"), "movie_id"),
        ("company", movies_with("movie_company", "company_id", build.productiondim, "production_bk"), "movie_id"),
        ("date", build.datedim.select(F.col("date_date").alias("release_date")).distinct(), "release_date"),
    ]
    for name, known, key in parts:
        movies = movies.join(known.withColumn(f"has_{name}", F.lit(True)), key, "left")
    reason = first_miss([(name, F.col(f"has_{name}").isNull()) for name, _, _ in parts])
    return movies.select("movie_id", "title", "revenue", reason.alias("reason")).where(F.col("reason").isNotNull())


def shared_names(entities: DataFrame) -> DataFrame:
    """Ids of (table_name, id, name) whose name, however it is written, another id of the table has."""
    named = entities.select("table_name", "id", comparable_name("name").alias("name")).where(F.col("name") != "")
    groups = named.groupBy("table_name", "name").agg(F.min("id").alias("first_id"), F.count("*").alias("ids"))
    return named.join(groups.where(F.col("ids") > 1), ["table_name", "name"]).select("table_name", "id", "first_id", "ids")


# ---------------------------------------------------------------- jobs


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return primary_key_violations(load_sources(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return foreign_key_violations(src, conform_lookups(src["ref_feed"]))


def check_text_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    return over_length_text(load_sources(spark, source_dir))


def source_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_quality(load_sources(spark, source_dir))


def late_bridge_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_links(load_sources(spark, source_dir))


def movies_without_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return unlisted_movies(star_build(spark, source_dir))


def same_name_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons and companies recorded under several ids with the same name."""
    src = load_sources(spark, source_dir)
    names = {"person": "person_name", "production_company": "company_name"}
    return shared_names(_union([
        latest_per_key(src[table], ENTITY_KEYS[table]).select(
            F.lit(table).alias("table_name"), F.col(ENTITY_KEYS[table]).alias("id"), F.col(name).alias("name"))
        for table, name in names.items()
    ]))
