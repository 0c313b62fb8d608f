"""Profiles of people."""

from __future__ import annotations

import datetime as dt

from cinestar.plans.profiles import filmographies
from cinestar.schemas import LANDED_SCHEMAS
from cinestar.sources.landed import SourceTables


def test_filmography_counts_distinct_films_in_one_pass(spark):
    at = dt.datetime(2024, 1, 1)
    movie = lambda key, year: (key, None, None, None, None, None, year and dt.date(year, 1, 1), None, None, None, None, None, None, at)
    rows = {
        "movie": [movie(1, 2000), movie(2, 2010), movie(3, None)],
        "person": [(10, "Ash", at), (11, "Bo", at), (12, "Cy", at)],
        "movie_cast": [(1, 10, "a", 0, 0, at), (1, 10, "b", 0, 1, at), (2, 10, "c", 0, 0, at), (9, 10, "d", 0, 0, at), (3, 11, "e", 0, 0, at)],
        "movie_crew": [(1, 10, 2, "Director", at), (1, 10, 4, "Writer", at), (None, 11, 2, "Director", at)],
    }
    tables = {name: spark.createDataFrame(data, LANDED_SCHEMAS[name]) for name, data in rows.items()}
    found = filmographies(SourceTables(spark, None, tables))
    assert sorted(map(tuple, found.collect())) == [
        (10, "Ash", 2, 1, 2000, 2010), (11, "Bo", 1, 0, None, None), (12, "Cy", 0, 0, None, None)]
    # Counting distinct values under two conditions would repeat every credit.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
