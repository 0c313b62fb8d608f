-- uses: lookups current
, credits AS (
    SELECT year(m.release_date) AS year, coalesce(l.name, 'Unspecified') AS gender, count(*) AS credits
    FROM (SELECT DISTINCT movie_id, person_id, character_name, gender_id, cast_order FROM movie_cast) c
    JOIN cur_movie m ON m.movie_id = c.movie_id
    LEFT JOIN lookups l ON l.feed = 'gender' AND l.id = c.gender_id
    GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, gender, credits, credits / sum(credits) OVER (PARTITION BY year) AS share FROM credits
