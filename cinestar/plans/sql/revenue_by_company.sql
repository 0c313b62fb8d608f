-- uses: lookups calendar current star
, per_movie AS (
    SELECT production_bk, production_company, movie_bk, max(revenue) AS once, sum(revenue) AS all_rows
    FROM star GROUP BY production_bk, production_company, movie_bk
)
SELECT production_bk, production_company, count(*) AS movies, sum(once) AS revenue, sum(all_rows) AS revenue_fact_sum
FROM per_movie GROUP BY production_bk, production_company
