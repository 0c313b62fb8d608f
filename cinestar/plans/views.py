"""The warehouse in plain SQL.

The five star tables are offered as views under their own names. A view shows the
loads that were in force when it was made, whole; make the views again to see
later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestar.plans.loads import Warehouse, loaded_warehouse
from cinestar.schemas import WAREHOUSE_TABLES

#: In which languages do the producing countries make movies? People are counted apart: films
#: and companies need far fewer rows than the whole fact.
LANGUAGES_OF_COUNTRIES = """
    WITH films AS (
        SELECT production_country, movie_language_code, count(DISTINCT movie_bk) AS movies,
               count(DISTINCT production_bk) AS companies, min(date_year) AS first_year, max(date_year) AS last_year
        FROM (SELECT DISTINCT movie_sk, production_sk, date_sk FROM moviesfact)
        JOIN moviedim ON movie_sk = movie_pk
        JOIN productiondim ON production_sk = production_pk
        JOIN datedim ON date_sk = date_pk
        GROUP BY production_country, movie_language_code
    ), people AS (
        SELECT production_country, movie_language_code, count(DISTINCT person_bk) AS persons
        FROM moviesfact
        JOIN moviedim ON movie_sk = movie_pk
        JOIN productiondim ON production_sk = production_pk
        JOIN persondim ON person_sk = person_pk
        GROUP BY production_country, movie_language_code
    )
    SELECT films.production_country, films.movie_language_code, movies, persons, companies, first_year, last_year
    FROM films
    JOIN people ON films.production_country <=> people.production_country
               AND films.movie_language_code <=> people.movie_language_code
"""


def create_star_views(warehouse: Warehouse) -> None:
    """Make or renew the views datedim, moviedim, persondim, productiondim and
    moviesfact in the current session."""
    load = warehouse.tables.load()
    for table in WAREHOUSE_TABLES:
        load.read(table).createOrReplaceTempView(table)


def star_sql_views(spark: SparkSession, source_dir: str, question: str = LANGUAGES_OF_COUNTRIES) -> DataFrame:
    """The answer to any SQL ``question`` over the five views of a full load."""
    create_star_views(loaded_warehouse(spark, source_dir))
    return spark.sql(question)
