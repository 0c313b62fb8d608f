-- uses: lookups calendar current star
, per_movie AS (
    SELECT production_language, movie_bk, max(revenue) AS once, sum(revenue) AS all_rows
    FROM star GROUP BY production_language, movie_bk
)
SELECT production_language, count(*) AS movies, sum(once) AS revenue, sum(all_rows) AS revenue_fact_sum
FROM per_movie GROUP BY production_language
