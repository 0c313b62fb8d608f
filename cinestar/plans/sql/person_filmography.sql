-- uses: current
, credits AS (
    SELECT DISTINCT person_id, movie_id, 'cast' AS kind FROM movie_cast WHERE person_id IS NOT NULL AND movie_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT person_id, movie_id, 'crew' AS kind FROM movie_crew WHERE person_id IS NOT NULL AND movie_id IS NOT NULL
),
per_person AS (
    SELECT c.person_id, count(DISTINCT CASE WHEN kind = 'cast' THEN c.movie_id END) AS acted,
           count(DISTINCT CASE WHEN kind = 'crew' THEN c.movie_id END) AS crewed,
           min(year(m.release_date)) AS first_year, max(year(m.release_date)) AS last_year
    FROM credits c JOIN cur_movie m ON m.movie_id = c.movie_id GROUP BY c.person_id
)
SELECT p.person_id, p.person_name, coalesce(acted, 0) AS acted, coalesce(crewed, 0) AS crewed,
       CAST(first_year AS INTEGER) AS first_year, CAST(last_year AS INTEGER) AS last_year
FROM cur_person p LEFT JOIN per_person q ON q.person_id = p.person_id
