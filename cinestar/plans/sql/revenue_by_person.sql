-- uses: lookups calendar current star
, per_movie AS (
    SELECT person_bk, person_name, movie_bk, max(revenue) AS once, sum(revenue) AS all_rows
    FROM star GROUP BY person_bk, person_name, movie_bk
)
SELECT person_bk, person_name, count(*) AS movies, sum(once) AS revenue, sum(all_rows) AS revenue_fact_sum
FROM per_movie GROUP BY person_bk, person_name
