"""Profiles of the landed film data: casts, crews, genres, money by year.

These read the landed change rows directly (current versions where a movie
or person attribute is needed) rather than the star, so they see every link,
not only the one the fact points to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestar.functions.text import comparable_name
from cinestar.operators.cube import once_per_entity
from cinestar.operators.lookups import distinct_rows, join_in_slices, join_null_safe
from cinestar.operators.versions import latest_per_key
from cinestar.plans import warehouse
from cinestar.session import new_work_dir
from cinestar.sources.feeds import conform_lookups, lookup, parse_feed_lines
from cinestar.sources.landed import SourceTables, load_sources


def _credits(df: DataFrame) -> DataFrame:
    """Distinct credit rows, change time ignored."""
    return df.drop("indate").distinct()


def cast_and_crew_sizes(src: SourceTables) -> DataFrame:
    movies = src["movie"].select("movie_id").distinct()
    cast = _credits(src["movie_cast"]).groupBy("movie_id").agg(
        F.count("*").alias("cast_credits"),
        F.count_distinct("person_id").alias("cast_people"),
    )
    crew = _credits(src["movie_crew"]).groupBy("movie_id").agg(
        F.count("*").alias("crew_credits"),
        F.count_distinct("person_id").alias("crew_people"),
        F.count_distinct("department_id").alias("departments"),
    )
    counts = ["cast_credits", "cast_people", "crew_credits", "crew_people", "departments"]
    return (
        movies.join(cast, "movie_id", "left")
        .join(crew, "movie_id", "left")
        .select("movie_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def department_crews(src: SourceTables, lookups: DataFrame) -> DataFrame:
    names = lookup(lookups, "department", "department_id", "department_name")
    per_dept = _credits(src["movie_crew"]).groupBy("department_id").agg(
        F.count("*").alias("credits"),
        F.count_distinct("person_id").alias("people"),
        F.count_distinct("movie_id").alias("movies"),
        F.count_distinct("job").alias("jobs"),
    )
    return per_dept.join(names, "department_id", "left").select(
        "department_id", "department_name", "credits", "people", "movies", "jobs"
    )


def gender_mix_by_year(src: SourceTables, lookups: DataFrame) -> DataFrame:
    years = latest_per_key(src["movie"], "movie_id").select(
        "movie_id", F.year("release_date").alias("year")
    )
    genders = lookup(lookups, "gender", "gender_id", "_gender_name")
    credits = (
        _credits(src["movie_cast"])
        .join(years, "movie_id")
        .join(genders, "gender_id", "left")
        .groupBy("year", F.coalesce(F.col("_gender_name"), F.lit(warehouse.DEFAULT_GENDER)).alias("gender"))
        .agg(F.count("*").alias("credits"))
    )
    per_year = Window.partitionBy("year")
    return credits.withColumn("share", F.col("credits") / F.sum("credits").over(per_year))


def approx_company_people(src: SourceTables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct cast members per company.

    One HyperLogLog sketch is built per movie (a hot movie is pre-combined on
    every map task), joined to the company links on ``movie_id`` (one row per
    movie, so a heavy cast never fans out), and sketches are unioned per
    company. lgConfigK 14 keeps the relative standard error near 0.8%.
    """
    links = (
        src["movie_company"].select("movie_id", "company_id")
        .where(F.col("movie_id").isNotNull() & F.col("company_id").isNotNull())
        .distinct()
    )
    sketches = (
        src["movie_cast"].where(F.col("person_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.hll_sketch_agg("person_id", lg_config_k).alias("sketch"))
    )
    return (
        links.join(sketches, "movie_id", "left")
        .groupBy("company_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "company_id",
            F.coalesce(F.hll_sketch_estimate("sketch").cast("double"), F.lit(0.0)).alias("people"),
        )
    )


def approx_revenue_quantiles(src: SourceTables, accuracy: int = 10000) -> DataFrame:
    movies = latest_per_key(src["movie"], "movie_id").where(
        (F.col("revenue") > 0) & F.col("release_date").isNotNull()
    )
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return (
        movies.groupBy(F.year("release_date").alias("year"))
        .agg(F.count("*").alias("movies"), q.alias("_q"))
        .select("year", "movies", F.col("_q")[0].alias("median_revenue"), F.col("_q")[1].alias("p90_revenue"))
    )


def filmographies(src: SourceTables) -> DataFrame:
    persons = latest_per_key(src["person"], "person_id").select("person_id", "person_name")
    years = latest_per_key(src["movie"], "movie_id").select("movie_id", F.year("release_date").alias("year"))

    def credited(table: str, kind: str) -> DataFrame:
        return distinct_rows(
            src[table].select("person_id", "movie_id")
            .where(F.col("person_id").isNotNull() & F.col("movie_id").isNotNull())
        ).withColumn("kind", F.lit(kind))

    credits = credited("movie_cast", "cast").unionByName(credited("movie_crew", "crew"))
    landed = src["movie_cast"].select("movie_id", "person_id").unionByName(src["movie_crew"].select("movie_id", "person_id"))
    per_person = (
        join_in_slices(credits, years, "movie_id", landed.where(F.col("movie_id").isNotNull()))
        .groupBy("person_id")
        .agg(
            F.count_if(F.col("kind") == "cast").alias("acted"),
            F.count_if(F.col("kind") == "crew").alias("crewed"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return persons.join(per_person, "person_id", "left").select(
        "person_id",
        "person_name",
        F.coalesce("acted", F.lit(0)).cast("bigint").alias("acted"),
        F.coalesce("crewed", F.lit(0)).cast("bigint").alias("crewed"),
        "first_year",
        "last_year",
    )


def money_by_year(src: SourceTables) -> DataFrame:
    movies = latest_per_key(src["movie"], "movie_id").where(
        F.col("release_date").isNotNull() & (F.col("budget") > 0) & (F.col("revenue") > 0)
    )
    return (
        movies.groupBy(F.year("release_date").alias("year"))
        .agg(F.count("*").alias("movies"), F.sum("budget").alias("budget"), F.sum("revenue").alias("revenue"))
        .withColumn("ratio", F.col("revenue") / F.col("budget"))
    )


def genre_revenue(src: SourceTables, lookups: DataFrame) -> DataFrame:
    movies = latest_per_key(src["movie"], "movie_id").select("movie_id", "revenue")
    links = (
        src["movie_genres"].select("movie_id", "genre_id")
        .where(F.col("movie_id").isNotNull() & F.col("genre_id").isNotNull())
        .distinct()
    )
    names = lookup(lookups, "genre", "genre_id", "genre_name")
    labelled = links.join(movies, "movie_id").join(names, "genre_id", "left")
    return once_per_entity(labelled, ["genre_name"], "movie_id", "revenue").drop("revenue_fact_sum")


def genre_labels(src: SourceTables, lookups: DataFrame) -> DataFrame:
    titles = latest_per_key(src["movie"], "movie_id").select("movie_id", "title")
    links = (
        src["movie_genres"].select("movie_id", "genre_id")
        .where(F.col("movie_id").isNotNull() & F.col("genre_id").isNotNull())
        .distinct()
    )
    names = lookup(lookups, "genre", "genre_id", "genre_name")
    return links.join(titles, "movie_id", "left").join(names, "genre_id", "left").select(
        "movie_id", "genre_id", "title", "genre_name"
    )


def genre_links_null_safe(src: SourceTables) -> DataFrame:
    """Genre links joined to the raw genre feed records where ids are equal
    or both NULL; the raw records are not conformed, so an id may repeat."""
    raw = (
        parse_feed_lines(src["ref_feed"])
        .where((F.col("feed") == "genre") & F.col("parsed"))
        .select(F.col("id").alias("_lookup_id"), F.col("name").alias("genre_name"))
    )
    links = src["movie_genres"].select("movie_id", "genre_id")
    return join_null_safe(links, raw, "genre_id", "_lookup_id").select("movie_id", "genre_id", "genre_name")


def gender_conflicts(movie_cast: DataFrame) -> DataFrame:
    return (
        movie_cast.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count_distinct("gender_id").alias("genders"),
            F.count("*").alias("credit_rows"),
            F.min("gender_id").alias("min_gender_id"),
            F.max("gender_id").alias("max_gender_id"),
        )
        .where(F.col("genders") >= 2)
    )


def common_movies(movie: DataFrame, cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Movies and revenue that each director and actor have in common.

    The directors are stored with their movies' revenue and read back, so that
    adaptive execution can split a film with a huge cast in the join.
    """
    spark = movie.sparkSession
    revenue = latest_per_key(movie.select("movie_id", "revenue", "indate"), "movie_id").drop("indate")
    directors = (
        crew.where((comparable_name("job") == "director") & F.col("person_id").isNotNull())
        .select("movie_id", F.col("person_id").alias("director_id"))
        .distinct()
        .join(revenue, "movie_id")
    )
    path = new_work_dir(spark, "directors")
    directors.write.parquet(path)
    actors = cast.select("movie_id", F.col("person_id").alias("actor_id")).where(F.col("actor_id").isNotNull()).distinct()
    return (
        actors.join(spark.read.parquet(path), "movie_id")
        .where(F.col("director_id") != F.col("actor_id"))
        .groupBy("director_id", "actor_id")
        .agg(F.count("*").alias("movies"), F.sum("revenue").alias("revenue"))
    )


# ---------------------------------------------------------------- jobs


def cast_and_crew_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cast_and_crew_sizes(load_sources(spark, source_dir))


def crew_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return department_crews(src, conform_lookups(src["ref_feed"]))


def cast_gender_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return gender_mix_by_year(src, conform_lookups(src["ref_feed"]))


def approx_people_per_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_company_people(load_sources(spark, source_dir))


def approx_revenue_quantiles_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_revenue_quantiles(load_sources(spark, source_dir))


def person_filmography(spark: SparkSession, source_dir: str) -> DataFrame:
    return filmographies(load_sources(spark, source_dir))


def budget_and_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return money_by_year(load_sources(spark, source_dir))


def revenue_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return genre_revenue(src, conform_lookups(src["ref_feed"]))


def movie_genre_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return genre_labels(src, conform_lookups(src["ref_feed"]))


def null_safe_genre_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return genre_links_null_safe(load_sources(spark, source_dir))


def person_gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return gender_conflicts(load_sources(spark, source_dir)["movie_cast"])


def movie_language_pick(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return warehouse.movie_language_pick(src["movie_languages"], conform_lookups(src["ref_feed"]))


def movie_country_pick(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return warehouse.movie_country_pick(src["production_country"], conform_lookups(src["ref_feed"]))


def person_gender_pick(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    cast = src["movie_cast"].where(F.col("person_id").isNotNull())
    return warehouse.person_gender_pick(cast, conform_lookups(src["ref_feed"]))


def director_actor_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return common_movies(src["movie"], src["movie_cast"], src["movie_crew"])
