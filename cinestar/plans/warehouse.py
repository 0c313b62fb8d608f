"""Dimensions and fact of the film warehouse.

``StarBuild`` declares, lazily, every table of the star from a set of landed
tables (the whole tables for a full load, or a staged batch):

* datedim: one row per calendar key from the workbook rows;
* moviedim: one row per current movie x genre link, with one language code;
* persondim: one row per current person x crew credit, with defaults for
  actors and unknown gender;
* productiondim: one row per current company x movie link, with one country
  and one language role of that movie;
* moviesfact: one row per current movie x cast credit x producing company,
  resolved to the four surrogate keys.

Dimensions repeat business keys by design (a movie has a row per genre). The
fact points at the highest surrogate key of each business key, so through the
fact a movie has one genre and a company one country.

Plans are shaped for large inputs: picks of one lookup row per key run as
window group limits, key resolution aggregates each dimension to one row per
business key before joining, and the movie x cast x company expansion joins
already-resolved narrow inputs on ``movie_id``, a film with a huge cast in slices.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.operators.constraints import split_over_length
from cinestar.operators.keys import assign_dense_keys
from cinestar.operators.lookups import distinct_rows, first_miss, highest_key, join_in_slices, pick_one
from cinestar.operators.versions import latest_per_key
from cinestar.schemas import TEXT_LIMITS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from cinestar.session import stored_once
from cinestar.sources.calendar import accepted_calendar
from cinestar.sources.feeds import conform_lookups, lookup
from cinestar.sources.landed import SourceTables, load_sources

DEFAULT_JOB = "Actor"
DEFAULT_GENDER = "Unspecified"
#: Business keys of the dimensions, and the source column that each equals in a fact combination.
SOURCE_KEYS = {"movie_bk": "movie_id", "person_bk": "person_id", "production_bk": "company_id", "date_date": "release_date"}
NOT_IN_FLAT = ("movie_runtime", "movie_budget", "movie_overview", "movie_release_date")


def table_columns(table: str) -> list[str]:
    """Column names of a warehouse table, in order."""
    return [c.strip().split(" ")[0] for c in WAREHOUSE_SCHEMAS[table].split(",")]


# ---------------------------------------------------------------- picks


def movie_language_pick(movie_languages: DataFrame, lookups: DataFrame) -> DataFrame:
    """One language link per movie: original role first, then the highest
    language id (NULLs last in both), with its language code and role name."""
    pick = pick_one(
        # Films have few languages each, so rows are dealt by film before they are sorted.
        movie_languages.select("movie_id", "language_id", "language_role_id").repartition("movie_id"),
        "movie_id",
        [F.col("language_role_id").asc_nulls_last(), F.col("language_id").desc_nulls_last()],
    )
    codes = lookup(lookups, "language", "language_id", "_language_name", code_name="language_code")
    roles = lookup(lookups, "language_role", "language_role_id", "language_role")
    return (
        pick.join(codes, "language_id", "left")
        .join(roles, "language_role_id", "left")
        .select("movie_id", "language_id", "language_role_id", "language_code", "language_role")
    )


def movie_country_pick(production_country: DataFrame, lookups: DataFrame) -> DataFrame:
    """One production country per movie: the highest non-NULL country id."""
    pick = pick_one(
        # Dealt by film before they are sorted, as for languages.
        production_country.select("movie_id", "country_id").repartition("movie_id"),
        "movie_id",
        [F.col("country_id").desc_nulls_last()],
    )
    names = lookup(lookups, "country", "country_id", "country_name")
    return pick.join(names, "country_id", "left").select("movie_id", "country_id", "country_name")


def person_gender_pick(movie_cast: DataFrame, lookups: DataFrame) -> DataFrame:
    """One gender per person from the acting credit ranked first by movie,
    cast order and gender id (all descending, NULLs last); 'Unspecified'
    when the credit has no gender or the gender has no name."""
    pick = pick_one(
        # People have few credits each, so rows are dealt by person before they are sorted.
        movie_cast.select("person_id", "movie_id", "cast_order", "gender_id").repartition("person_id"),
        "person_id",
        [
            F.col("movie_id").desc_nulls_last(),
            F.col("cast_order").desc_nulls_last(),
            F.col("gender_id").desc_nulls_last(),
        ],
    )
    names = lookup(lookups, "gender", "gender_id", "_gender_name")
    return pick.join(names, "gender_id", "left").select(
        "person_id",
        "gender_id",
        F.coalesce(F.col("_gender_name"), F.lit(DEFAULT_GENDER)).alias("gender"),
    )


# ---------------------------------------------------------------- the build


class StarBuild:
    """Lazily declared star schema over a set of landed tables.

    ``key_starts`` continues surrogate keys after already stored ones
    (table -> highest stored key). Each dimension is numbered once per build
    and reused by the fact and the star.
    """

    def __init__(self, sources: SourceTables, key_starts: dict[str, int] | None = None,
                 lookups: DataFrame | None = None):
        self.sources = sources
        self.key_starts = dict(key_starts or {})
        self._lookups = lookups

    # -- shared inputs

    @cached_property
    def lookups(self) -> DataFrame:
        if self._lookups is not None:
            return self._lookups
        return conform_lookups(self.sources["ref_feed"])

    @cached_property
    def current_movies(self) -> DataFrame:
        return latest_per_key(self.sources["movie"], "movie_id")

    @cached_property
    def current_persons(self) -> DataFrame:
        return latest_per_key(self.sources["person"], "person_id")

    @cached_property
    def current_companies(self) -> DataFrame:
        return latest_per_key(self.sources["production_company"], "company_id")

    @cached_property
    def language_pick(self) -> DataFrame:
        return movie_language_pick(self.sources["movie_languages"], self.lookups)

    # -- datedim

    @cached_property
    def datedim(self) -> DataFrame:
        accepted = accepted_calendar(self.sources["calendar_sheet"])
        return pick_one(
            accepted, "date_pk", [F.col("sheet").desc(), F.col("row_no").desc()]
        ).select(*table_columns("datedim"))

    # -- moviedim

    @cached_property
    def movie_candidates(self) -> DataFrame:
        links = distinct_rows(
            self.sources["movie_genres"]
            .select("movie_id", "genre_id")
            .where(F.col("movie_id").isNotNull())
        )
        genres = lookup(self.lookups, "genre", "genre_id", "movie_genre")
        language = self.language_pick.select("movie_id", F.col("language_code").alias("movie_language_code"))
        return (
            self.current_movies.join(links, "movie_id", "left")
            .join(genres, "genre_id", "left")
            .join(language, "movie_id", "left")
            .select(
                F.col("movie_id").alias("movie_bk"),
                F.col("title").alias("movie_title"),
                "movie_genre",
                "movie_language_code",
                F.col("runtime").alias("movie_runtime"),
                F.col("budget").alias("movie_budget"),
                F.col("overview").alias("movie_overview"),
                F.col("release_date").alias("movie_release_date"),
                "genre_id",
            )
        )

    @cached_property
    def _movie_split(self) -> tuple[DataFrame, DataFrame]:
        return split_over_length(stored_once(self.movie_candidates, "movie_candidates"), TEXT_LIMITS["moviedim"])

    @cached_property
    def moviedim(self) -> DataFrame:
        kept, _ = self._movie_split
        keyed = assign_dense_keys(
            kept,
            "movie_pk",
            [F.col("movie_bk").asc(), F.col("genre_id").asc_nulls_first()],
            start=self.key_starts.get("moviedim", 0),
        )
        return keyed.select(*table_columns("moviedim"))

    # -- persondim

    @cached_property
    def person_candidates(self) -> DataFrame:
        credits = distinct_rows(
            self.sources["movie_crew"]
            .select("person_id", "movie_id", "department_id", "job")
            .where(F.col("person_id").isNotNull())
        )
        departments = lookup(self.lookups, "department", "department_id", "person_department")
        gender = person_gender_pick(self.sources["movie_cast"], self.lookups).select(
            "person_id", F.col("gender").alias("person_gender")
        )
        return (
            self.current_persons.join(credits, "person_id", "left")
            .join(departments, "department_id", "left")
            .join(gender, "person_id", "left")
            .select(
                F.col("person_id").alias("person_bk"),
                "person_name",
                F.coalesce(F.col("person_gender"), F.lit(DEFAULT_GENDER)).alias("person_gender"),
                "person_department",
                F.coalesce(F.col("job"), F.lit(DEFAULT_JOB)).alias("person_job"),
                F.col("movie_id").alias("_credit_movie_id"),
                F.col("department_id").alias("_credit_department_id"),
                F.col("job").alias("_credit_job"),
            )
        )

    @cached_property
    def _person_split(self) -> tuple[DataFrame, DataFrame]:
        return split_over_length(stored_once(self.person_candidates, "person_candidates"), TEXT_LIMITS["persondim"])

    @cached_property
    def persondim(self) -> DataFrame:
        kept, _ = self._person_split
        keyed = assign_dense_keys(
            kept,
            "person_pk",
            [
                F.col("person_bk").asc(),
                F.col("_credit_movie_id").asc_nulls_first(),
                F.col("_credit_department_id").asc_nulls_first(),
                F.col("_credit_job").asc_nulls_first(),
            ],
            start=self.key_starts.get("persondim", 0),
        )
        return keyed.select(*table_columns("persondim"))

    # -- productiondim

    @cached_property
    def production_candidates(self) -> DataFrame:
        links = distinct_rows(
            self.sources["movie_company"]
            .select("company_id", "movie_id")
            .where(F.col("company_id").isNotNull())
        )
        known = distinct_rows(self.sources["movie"].select("movie_id")).withColumn("_known", F.lit(True))
        country = movie_country_pick(self.sources["production_country"], self.lookups).select(
            "movie_id", "country_name"
        )
        role = self.language_pick.select("movie_id", "language_role")
        # Links without a movie would all meet in one task of the movie join.
        movies = known.join(country, "movie_id", "left").join(role, "movie_id", "left")
        linked = (
            links.where(F.col("movie_id").isNotNull()).join(movies, "movie_id", "left")
            .unionByName(links.where(F.col("movie_id").isNull()), allowMissingColumns=True)
        )
        return (
            self.current_companies.join(linked, "company_id", "left")
            .select(
                F.col("company_id").alias("production_bk"),
                F.col("company_name").alias("production_company"),
                F.when(F.col("_known"), F.col("country_name")).alias("production_country"),
                F.when(F.col("_known"), F.col("language_role")).alias("production_language"),
                F.col("movie_id").alias("_link_movie_id"),
            )
        )

    @cached_property
    def _production_split(self) -> tuple[DataFrame, DataFrame]:
        return split_over_length(stored_once(self.production_candidates, "production_candidates"), TEXT_LIMITS["productiondim"])

    @cached_property
    def productiondim(self) -> DataFrame:
        kept, _ = self._production_split
        keyed = assign_dense_keys(
            kept,
            "production_pk",
            [F.col("production_bk").asc(), F.col("_link_movie_id").asc_nulls_first()],
            start=self.key_starts.get("productiondim", 0),
        )
        return keyed.select(*table_columns("productiondim"))

    # -- rejects

    def dimension_rejects(self, *tables: str) -> DataFrame:
        """Over-length candidate rows per (table_name, bk, reason) with a row count,
        of all dimensions or the named ones."""
        splits = {"moviedim": "movie", "persondim": "person", "productiondim": "production"}
        parts = []
        for table in tables or splits:
            rejected = getattr(self, f"_{splits[table]}_split")[1]
            parts.append(rejected.select(F.lit(table).alias("table_name"), F.col(f"{splits[table]}_bk").alias("bk"), "reason"))
        return reduce(DataFrame.unionByName, parts).groupBy("table_name", "bk", "reason").agg(F.count("*").alias("rows"))

    # -- fact

    def fact_combinations(
        self, dims: dict[str, DataFrame] | None = None, shown: dict[str, list[str]] | None = None
    ) -> DataFrame:
        """Current movie x distinct cast row x distinct company of the movie,
        each resolved against the dimensions (missing keys stay NULL) and
        tagged with ``reason``, the first dimension that misses.

        ``dims`` defaults to this build's own dimensions; an incremental load
        passes the whole stored dimensions instead. ``shown`` names attributes of
        each dimension to carry along.
        """
        dims = dims or {
            "moviedim": self.moviedim,
            "persondim": self.persondim,
            "productiondim": self.productiondim,
            "datedim": self.datedim,
        }
        shown = {table: [] for table in dims} | (shown or {})

        def keys(table: str, bk: str, pk: str) -> DataFrame:
            if not shown[table]:
                return highest_key(dims[table], bk, pk)
            return pick_one(dims[table].select(bk, pk, *shown[table]), bk, [F.col(pk).desc_nulls_last()])

        movie_keys = keys("moviedim", "movie_bk", "movie_pk")
        person_keys = keys("persondim", "person_bk", "person_pk")
        company_keys = keys("productiondim", "production_bk", "production_pk")
        date_keys = keys("datedim", "date_date", "date_pk").withColumnRenamed("date_pk", "date_sk")
        movies = (
            self.current_movies.select(
                "movie_id", "release_date", "popularity", "revenue", "vote_count", "vote_average"
            )
            .join(movie_keys.withColumnRenamed("movie_bk", "movie_id"), "movie_id", "left")
            .join(date_keys, F.col("release_date") == F.col("date_date"), "left")
            .drop("date_date")
            .withColumnRenamed("movie_pk", "movie_sk")
        )
        cast = (
            distinct_rows(
                self.sources["movie_cast"]
                .select("movie_id", "person_id", "character_name", "gender_id", "cast_order")
                .where(F.col("movie_id").isNotNull())
            )
            .join(person_keys.withColumnRenamed("person_bk", "person_id"), "person_id", "left")
            .select("movie_id", "person_id", F.col("person_pk").alias("person_sk"), *shown["persondim"])
        )
        companies = (
            distinct_rows(
                self.sources["movie_company"].select("movie_id", "company_id").where(F.col("movie_id").isNotNull())
            )
            .join(company_keys.withColumnRenamed("production_bk", "company_id"), "company_id", "left")
            .select("movie_id", "company_id", F.col("production_pk").alias("production_sk"), *shown["productiondim"])
        )
        cast_rows = self.sources["movie_cast"].select("movie_id", "person_id").where(F.col("movie_id").isNotNull())
        combos = join_in_slices(cast, movies.join(companies, "movie_id"), "movie_id", cast_rows)
        reason = first_miss(
            [
                ("movie", F.col("movie_sk").isNull()),
                ("person", F.col("person_sk").isNull()),
                ("company", F.col("production_sk").isNull()),
                ("date", F.col("date_sk").isNull()),
            ]
        )
        return combos.withColumn("reason", reason)

    @cached_property
    def _combinations(self) -> DataFrame:
        return self.fact_combinations()

    @staticmethod
    def resolved(combos: DataFrame) -> DataFrame:
        return combos.where(F.col("reason").isNull()).select(*table_columns("moviesfact"))

    @staticmethod
    def unresolved(combos: DataFrame) -> DataFrame:
        return combos.where(F.col("reason").isNotNull()).select(
            "movie_id", "person_id", "company_id", "release_date", "reason"
        )

    @cached_property
    def moviesfact(self) -> DataFrame:
        return self.resolved(self._combinations)

    @cached_property
    def unresolved_fact_rows(self) -> DataFrame:
        return self.unresolved(self._combinations)

    def flat(self) -> DataFrame:
        """Every fact row with the attributes of the four dimension rows it points to.

        They are looked up before films, credits and companies are combined, so
        they travel once for each of those and not once for each fact.
        """
        columns = [c for t, (_, pk) in Star.LINKS.items() for c in table_columns(t) if c != pk and c not in NOT_IN_FLAT]
        shown = {t: [c for c in columns if c in table_columns(t) and c not in SOURCE_KEYS] for t in Star.LINKS}
        facts = self.fact_combinations(shown=shown).where(F.col("reason").isNull())
        return facts.select(*table_columns("moviesfact"), *[F.col(SOURCE_KEYS.get(c, c)).alias(c) for c in columns])

    # -- star

    @cached_property
    def star(self) -> Star:
        return Star({t: getattr(self, t) for t in WAREHOUSE_TABLES})


class Star:
    """The five warehouse tables, joined on demand."""

    # Dimension table: (key in the fact, key in the dimension).
    LINKS = {
        "moviedim": ("movie_sk", "movie_pk"),
        "persondim": ("person_sk", "person_pk"),
        "productiondim": ("production_sk", "production_pk"),
        "datedim": ("date_sk", "date_pk"),
    }

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    def _join(self, facts: DataFrame, shown: dict[str, list[str]]) -> DataFrame:
        for table, columns in shown.items():
            fact_key, key = self.LINKS[table]
            facts = facts.join(self.tables[table].select(F.col(key).alias(fact_key), *columns), fact_key)
        return facts

    def summary(self, *columns: str) -> DataFrame:
        """The distinct fact rows in terms of ``columns`` (measures and
        dimension attributes), with ``fact_rows``, how many rows each stands for.

        The fact shrinks to one row per combination of the dimension keys that
        matter before it meets a dimension, and the other dimensions aren't read.
        """
        shown = {t: [c for c in columns if c in table_columns(t)] for t in self.LINKS}
        shown = {t: names for t, names in shown.items() if names}
        measures = [c for c in columns if c in table_columns("moviesfact")]
        facts = self.tables["moviesfact"].groupBy(*[self.LINKS[t][0] for t in shown], *measures).agg(
            F.count("*").alias("fact_rows")
        )
        return self._join(facts, shown).select(*columns, "fact_rows")


def star_build(spark: SparkSession, source_dir: str) -> StarBuild:
    """The star over the whole landed tables under ``source_dir``."""
    return StarBuild(load_sources(spark, source_dir))
