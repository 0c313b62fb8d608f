"""Movies as whole documents, for readers that want all about a movie in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinestar.operators.versions import latest_per_key
from cinestar.session import new_work_dir
from cinestar.sources.documents import extract_paths, write_documents
from cinestar.sources.feeds import conform_lookups, lookup
from cinestar.sources.landed import SourceTables, load_sources


def _named_list(links: DataFrame, key: str, names: DataFrame, name: str) -> DataFrame:
    """(movie_id, ``name``): the distinct ids a movie is linked to, ascending, with their names."""
    ids = links.select("movie_id", F.col(key).alias("id")).where("movie_id is not null and id is not null").distinct()
    entry = F.struct("id", "name")
    return ids.join(names, "id", "left").groupBy("movie_id").agg(F.sort_array(F.collect_list(entry)).alias(name))


def assemble_movies(src: SourceTables) -> DataFrame:
    """One row per current movie: movie_id, title, release_date, runtime, and the
    lists genres, companies, languages and countries (NULL if empty)."""
    lookups = conform_lookups(src["ref_feed"])
    companies = latest_per_key(src["production_company"], "company_id").select(
        F.col("company_id").alias("id"), F.col("company_name").alias("name")
    )
    movies = latest_per_key(src["movie"], "movie_id").select("movie_id", "title", "release_date", "runtime")
    for table, key, names, name in (
        ("movie_genres", "genre_id", lookup(lookups, "genre", "id", "name"), "genres"),
        ("movie_company", "company_id", companies, "companies"),
        ("movie_languages", "language_id", lookup(lookups, "language", "id", "name"), "languages"),
        ("production_country", "country_id", lookup(lookups, "country", "id", "name"), "countries"),
    ):
        movies = movies.join(_named_list(src[table], key, names, name), "movie_id", "left")
    return movies


def movie_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage each movie as a document, and read it back: its id, the whole
    document as JSON text, and its companies with each entry as JSON text."""
    path = new_work_dir(spark, "movie_documents")
    write_documents(assemble_movies(load_sources(spark, source_dir)), path)
    return extract_paths(spark.read.text(path), "value", {
        "movie_id": ("movie_id", T.LongType()),
        "document": ("*", None),
        "companies": ("companies", T.ArrayType(T.StringType())),
    })
