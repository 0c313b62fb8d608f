"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import duckdb

from cinestar.plans import profiles
from tests.compare import TABLES


def _con(source: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return con


def test_people_per_company_within_five_percent(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    exact = dict(_con(source).sql(
        """SELECT l.company_id, count(DISTINCT c.person_id)
           FROM (SELECT DISTINCT movie_id, company_id FROM movie_company
                 WHERE movie_id IS NOT NULL AND company_id IS NOT NULL) l
           LEFT JOIN movie_cast c ON c.movie_id = l.movie_id GROUP BY l.company_id""").fetchall())
    got = {r["company_id"]: r["people"] for r in profiles.approx_people_per_company(spark, source).collect()}
    assert set(got) == set(exact)
    for company, n in exact.items():
        assert (got[company] == 0) if n == 0 else abs(got[company] - n) <= 0.05 * n


def test_revenue_quantiles_within_rank_error(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    values = _con(source).sql(
        """WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id
                 ORDER BY indate DESC NULLS LAST) rn FROM movie) WHERE rn = 1)
           SELECT year(release_date), list(revenue ORDER BY revenue) FROM cur
           WHERE revenue > 0 AND release_date IS NOT NULL GROUP BY 1""").fetchall()
    by_year = {y: v for y, v in values}
    for r in profiles.approx_revenue_quantiles_by_year(spark, source).collect():
        ordered = by_year[r["year"]]
        n = len(ordered)
        assert r["movies"] == n
        slack = max(1, 0.01 * n)
        for q, value in ((0.5, r["median_revenue"]), (0.9, r["p90_revenue"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert any(abs(rank - target) <= slack for rank in ranks)
