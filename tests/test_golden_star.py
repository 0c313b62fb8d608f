"""A four-movie worked example of the star: grain, defaults, picks and drops.

All rows are made up for the test. Gamma has no company and Delta no release
date, so neither reaches the fact; Cy has only a crew credit; Alpha counts
under 'Spoken' because North resolves to the production row built from Beta.
"""

from __future__ import annotations

import datetime as dt

import pytest
from cinestar.plans.warehouse import Star, StarBuild
from cinestar.schemas import LANDED_SCHEMAS, OTHER_SCHEMAS
from cinestar.sources.landed import SourceTables

T0 = dt.datetime(2024, 1, 1)
LANDED_AT = dt.datetime(2023, 9, 30, 6)


def _feed_lines():
    files = {
        ("genre", "genre.xml"): ['<?xml version="1.0"?>', "<root>",
                                 "  <row><genre_id>1</genre_id><genre_name>Comedy</genre_name></row>",
                                 "  <row><genre_id>2</genre_id><genre_name>Drama</genre_name></row>", "</root>"],
        ("gender", "gender.xml"): ["<root>",
                                   "<row><gender_id>0</gender_id><gender>Unspecified</gender></row>",
                                   "<row><gender_id>1</gender_id><gender>Female</gender></row>",
                                   "<row><gender_id>2</gender_id><gender>Male</gender></row>", "</root>"],
        ("country", "country.json"): ['{"country_id":"1","country_iso_code":"FR","country_name":"France"}',
                                      '{"country_id":"2","country_iso_code":"JP","country_name":"Japan"}'],
        ("department", "department.json"): ['{"department_id":"2","department_name":"Directing"}',
                                            '{"department_id":"4","department_name":"Writing"}'],
        ("language", "language.csv"): ["language_id,language_code,language_name", "1,en,English", "2,fr,French"],
        ("language_role", "language_role.csv"): ["role_id,language_role", "1,Original", "2,Spoken"],
    }
    return [(feed, name, LANDED_AT, i + 1, line) for (feed, name), lines in files.items()
            for i, line in enumerate(lines)]


def _calendar():
    rows, day, n = [], dt.date(2000, 1, 1), 0
    while day <= dt.date(2001, 12, 31):
        n += 1
        rows.append(("2000s", n, day.isoformat(), day.strftime("%Y%m%d"), str(day.year),
                     str((day.month - 1) // 3 + 1), str(day.month), day.strftime("%B")))
        day += dt.timedelta(days=1)
    return rows


@pytest.fixture(scope="module")
def build(spark):
    def df(name, rows):
        ddl = LANDED_SCHEMAS.get(name) or OTHER_SCHEMAS[name]
        return spark.createDataFrame(rows, ddl)

    def movie(mid, title, revenue, release):
        return (mid, title, 10.0, None, "ov", 1.0, release, revenue, 90, "Released", None, 5.0, 3, T0)

    tables = {
        "movie": df("movie", [movie(1, "Alpha", 100.0, dt.date(2000, 2, 29)), movie(2, "Beta", 50.0, dt.date(2001, 7, 1)),
                              movie(3, "Gamma", 70.0, dt.date(2001, 7, 1)), movie(4, "Delta", 30.0, None)]),
        "person": df("person", [(10, "Ash", T0), (11, "Bo", T0), (12, "Cy", T0)]),
        "production_company": df("production_company", [(20, "North", T0), (21, "South", T0), (22, "Idle", T0)]),
        "movie_cast": df("movie_cast", [(1, 10, "a", 0, 0, T0), (1, 11, "b", 2, 1, T0), (2, 10, "c", 1, 0, T0),
                                        (3, 11, "d", 2, 0, T0), (4, 11, "e", 2, 0, T0)]),
        "movie_crew": df("movie_crew", [(1, 11, 2, "Director", T0), (2, 11, 2, "Director", T0), (1, 12, 4, "Writer", T0)]),
        "movie_languages": df("movie_languages", [(1, 2, 2, T0), (1, 1, 1, T0), (2, 2, 2, T0), (4, 1, 1, T0)]),
        "movie_company": df("movie_company", [(1, 20, T0), (1, 21, T0), (2, 20, T0), (4, 21, T0)]),
        "movie_genres": df("movie_genres", [(1, 1, T0), (1, 2, T0), (2, 2, T0)]),
        "production_country": df("production_country", [(1, 1, T0), (1, 2, T0), (2, 1, T0)]),
        "ref_feed": df("ref_feed", _feed_lines()),
        "calendar_sheet": df("calendar_sheet", _calendar()),
    }
    return StarBuild(SourceTables(spark, None, tables))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_movie_dimension(build):
    assert rows(build.moviedim, "movie_pk", "movie_bk", "movie_title", "movie_genre", "movie_language_code") == [
        (1, 1, "Alpha", "Comedy", "en"), (2, 1, "Alpha", "Drama", "en"), (3, 2, "Beta", "Drama", "fr"),
        (4, 3, "Gamma", None, None), (5, 4, "Delta", None, "en"),
    ]


def test_person_dimension(build):
    assert rows(build.persondim, "person_pk", "person_bk", "person_name", "person_gender", "person_department", "person_job") == [
        (1, 10, "Ash", "Female", None, "Actor"), (2, 11, "Bo", "Male", "Directing", "Director"),
        (3, 11, "Bo", "Male", "Directing", "Director"), (4, 12, "Cy", "Unspecified", "Writing", "Writer"),
    ]


def test_production_dimension(build):
    assert rows(build.productiondim, "production_pk", "production_bk", "production_company",
                "production_country", "production_language") == [
        (1, 20, "North", "Japan", "Original"), (2, 20, "North", "France", "Spoken"),
        (3, 21, "South", "Japan", "Original"), (4, 21, "South", None, "Original"), (5, 22, "Idle", None, None),
    ]


def test_fact_and_drops(build):
    assert rows(build.moviesfact, "movie_sk", "person_sk", "production_sk", "date_sk", "revenue") == [
        (2, 1, 2, 20000229, 100.0), (2, 1, 4, 20000229, 100.0), (2, 3, 2, 20000229, 100.0),
        (2, 3, 4, 20000229, 100.0), (3, 1, 2, 20010701, 50.0),
    ]
    assert rows(build.unresolved_fact_rows, "movie_id", "reason") == [(4, "date")]


def test_flat_rows_show_the_dimension_rows_of_their_keys(build):
    flat = build.flat()
    joined = build.moviesfact
    for table, (fact_key, key) in Star.LINKS.items():
        joined = joined.join(getattr(build, table).withColumnRenamed(key, fact_key), fact_key)
    assert rows(flat, *flat.columns) == rows(joined, *flat.columns) and flat.count() == 5
