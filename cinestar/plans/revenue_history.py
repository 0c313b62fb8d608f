"""How the dashboard's movie revenue moved from month-end to month-end.

The dashboard at a month's end lists the movies that a full load of the rows landed
by then gives a fact. No warehouse is loaded for that: one pass over the landed
tables finds, for every movie, person and company, in which months it would have
had a dimension row. Months are numbers from 0, a row without a change time counts
from the first, and a set of months is a short array. A movie is listed in the
months in which it, its release date, one of its cast and one of its companies
have a row.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestar.operators.versions import latest_per_key
from cinestar.plans.warehouse import StarBuild
from cinestar.schemas import LANDED_TABLES, TEXT_LIMITS
from cinestar.sources.feeds import lookup
from cinestar.sources.landed import SourceTables, load_sources

CHANGES_DDL = "month date, movie_bk bigint, change string, revenue_before double, revenue_after double"


def _fits(table: str, **columns: str) -> Column:
    """Whether source columns fit the columns of a dimension that they feed; NULL fits."""
    limits = dict(TEXT_LIMITS[table])
    checks = [F.coalesce(F.length(source) <= limits[target], F.lit(True)) for target, source in columns.items()]
    return reduce(Column.__and__, checks)


def _union(rows: DataFrame, key: str) -> DataFrame:
    """All months of each key. Few different sets occur, so they shrink before the shuffle."""
    return rows.groupBy(key).agg(F.array_distinct(F.flatten(F.collect_set("months"))).alias("months"))


def _limit(rows: DataFrame, key: str, others: DataFrame, combine) -> DataFrame:
    """``rows`` with their months combined with those of the same key in ``others``, if it is there."""
    joined = rows.join(others.select(key, F.col("months").alias("_others")), key, "left")
    months = F.when(F.col("_others").isNull(), F.col("months")).otherwise(combine("months", "_others"))
    return joined.withColumn("months", months).drop("_others")


class MonthEnds:
    """What the landed tables held at the end of ``count`` months from that of ``first`` on."""

    def __init__(self, src: SourceTables, first: dt.datetime, count: int):
        self.src, self.count = src, count
        self.first = dt.date(first.year, first.month, 1)
        self.all = F.sequence(F.lit(0), F.lit(count - 1))
        self.build = StarBuild(src)

    def _landed(self, table: str) -> DataFrame:
        month = (F.year("indate") - self.first.year) * 12 + F.month("indate") - self.first.month
        return self.src[table].withColumn("month", F.coalesce(month, F.lit(0)))

    def _until_next(self, rows: DataFrame, key: str) -> DataFrame:
        """Adds the months from each row's own to that of the key's next row."""
        following = F.lead("month").over(Window.partitionBy(key).orderBy("month"))
        return rows.withColumn("months", F.sequence("month", F.coalesce(following, F.lit(self.count)) - 1))

    def _versions(self, table: str, key: str) -> DataFrame:
        return self._until_next(latest_per_key(self._landed(table), [key, "month"]), key)

    def _overlong_picks(self, table: str, key: str, rank: list[Column], *names: DataFrame) -> DataFrame:
        """Months in which the link picked for a key, the highest by ``rank``, has one of ``names``."""
        so_far = Window.partitionBy(key).orderBy("month")
        picks = self._landed(table).groupBy(key, "month").agg(F.max(F.struct(*rank)).alias("pick"))
        picks = self._until_next(picks.withColumn("pick", F.max("pick").over(so_far)), key).select(key, "months", "pick.*")
        return _union(reduce(DataFrame.unionByName, [picks.join(n, n.columns[0]).select(key, "months") for n in names]), key)

    def _overlong(self, feed: str, table: str, column: str, value: str = "name") -> DataFrame:
        """Ids of a reference list whose name or code doesn't fit a dimension's column."""
        names = lookup(self.build.lookups, feed, f"{feed}_id", "name", code_name="code")
        return names.where(~_fits(table, **{column: value})).select(f"{feed}_id")

    def _linked(self, links: DataFrame, key: str, fits: Column) -> DataFrame:
        """Months in which a key has no link yet, or one that fits."""
        found = links.groupBy(key).agg(F.min("month").alias("any"), F.min(F.when(fits, F.col("month"))).alias("fit"))
        months = F.filter(self.all, lambda m: (m < F.col("any")) | F.coalesce(m >= F.col("fit"), F.lit(False)))
        return found.select(key, months.alias("months"))

    @cached_property
    def _language_rank(self) -> list[Column]:
        return [(-F.col("language_role_id")).alias("first_role"), F.col("language_id"), F.col("language_role_id")]

    def persons(self) -> DataFrame:
        """Months in which each person has a dimension row."""
        rows = _union(self._versions("person", "person_id").where(_fits("persondim", person_name="person_name")), "person_id")
        departments = lookup(self.build.lookups, "department", "department_id", "department")
        credits = self._landed("movie_crew").join(departments, "department_id", "left")
        fits = _fits("persondim", person_job="job", person_department="department")
        rows = _limit(rows, "person_id", self._linked(credits, "person_id", fits), F.array_intersect)
        genders = self._overlong_picks(
            "movie_cast", "person_id", [F.col(c) for c in ("movie_id", "cast_order", "gender_id")],
            self._overlong("gender", "persondim", "person_gender"),
        )
        return _limit(rows, "person_id", genders, F.array_except)

    def companies(self) -> DataFrame:
        """Months in which each company with a link to a movie has a dimension row."""
        rows = _union(
            self._versions("production_company", "company_id").where(_fits("productiondim", production_company="company_name")),
            "company_id",
        )
        countries = self._overlong_picks(
            "production_country", "movie_id", [F.col("country_id")], self._overlong("country", "productiondim", "production_country")
        )
        roles = self._overlong_picks(
            "movie_languages", "movie_id", self._language_rank, self._overlong("language_role", "productiondim", "production_language")
        )
        # Country and language of a movie count from its own first row on.
        known = self._landed("movie").groupBy("movie_id").agg(F.min("month").alias("known"))
        barred = _union(countries.unionByName(roles), "movie_id").join(known, "movie_id").select(
            "movie_id", F.filter("months", lambda m: m >= F.col("known")).alias("months")
        )
        links = self._landed("movie_company").where("company_id is not null").select(
            "company_id", "movie_id", F.sequence("month", F.lit(self.count - 1)).alias("months")
        )
        links = _union(_limit(links, "movie_id", barred, F.array_except), "company_id")
        return _limit(rows, "company_id", links, F.array_intersect)

    def _through(self, table: str, key: str, entities: DataFrame) -> DataFrame:
        """Months in which each movie has a link to one of ``entities`` with a dimension row."""
        links = self._landed(table).where("movie_id is not null").groupBy("movie_id", key).agg(F.min("month").alias("month"))
        months = F.filter("months", lambda m: m >= F.col("month"))
        return _union(links.join(entities, key).select("movie_id", months.alias("months")), "movie_id")

    def listed(self) -> DataFrame:
        """movie_id, revenue and the months in which the dashboard shows the movie with it."""
        dates = self.build.datedim.select(F.col("date_date").alias("release_date"))
        rows = (
            self._versions("movie", "movie_id").where(_fits("moviedim", movie_title="title", movie_overview="overview"))
            .join(dates, "release_date", "left_semi").select("movie_id", "revenue", "months")
        )
        genres = lookup(self.build.lookups, "genre", "genre_id", "genre")
        links = self._landed("movie_genres").join(genres, "genre_id", "left")
        rows = _limit(rows, "movie_id", self._linked(links, "movie_id", _fits("moviedim", movie_genre="genre")), F.array_intersect)
        languages = self._overlong_picks(
            "movie_languages", "movie_id", self._language_rank, self._overlong("language", "moviedim", "movie_language_code", "code")
        )
        rows = _limit(rows, "movie_id", languages, F.array_except)
        for table, key, entities in (("movie_cast", "person_id", self.persons()), ("movie_company", "company_id", self.companies())):
            through = self._through(table, key, entities).withColumnRenamed("months", "through")
            rows = rows.join(through, "movie_id").withColumn("months", F.array_intersect("months", "through")).drop("through")
        return rows

    def changes(self) -> DataFrame:
        """One row per month and movie that appeared, disappeared or got another revenue."""
        by_month = F.transform("months", lambda m: F.struct(m.alias("month"), F.col("revenue").cast("double").alias("revenue")))
        movies = self.listed().select("movie_id", by_month.alias("states")).groupBy("movie_id").agg(
            F.map_from_entries(F.flatten(F.collect_list("states"))).alias("revenue")
        )
        step = lambda m: F.struct(
            m.alias("month"),
            F.map_contains_key("revenue", m - 1).alias("was"),
            F.map_contains_key("revenue", m).alias("is"),
            F.try_element_at("revenue", m - 1).alias("before"),
            F.try_element_at("revenue", m).alias("after"),
        )
        changed = lambda s: (s["was"] != s["is"]) | ~s["before"].eqNullSafe(s["after"])
        change = F.when(~F.col("step.was"), "appeared").when(~F.col("step.is"), "disappeared").otherwise("corrected")
        return movies.select("movie_id", F.explode(F.filter(F.transform(self.all, step), changed)).alias("step")).select(
            F.add_months(F.lit(self.first), F.col("step.month")).alias("month"),
            F.col("movie_id").alias("movie_bk"),
            change.alias("change"),
            F.col("step.before").alias("revenue_before"),
            F.col("step.after").alias("revenue_after"),
        )


def revenue_changes(src: SourceTables) -> DataFrame:
    """Changes of the dashboard's movies in every month from the first landed change to the last."""
    spans = [src[t].agg(F.min("indate").alias("first"), F.max("indate").alias("last")) for t in LANDED_TABLES]
    first, last = reduce(DataFrame.unionByName, spans).agg(F.min("first"), F.max("last")).first()
    if first is None:
        return src.spark.createDataFrame([], CHANGES_DDL)
    return MonthEnds(src, first, (last.year - first.year) * 12 + last.month - first.month + 1).changes()


def explain_revenue_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies that appeared on the dashboard, left it or were corrected, month by month."""
    return revenue_changes(load_sources(spark, source_dir))
