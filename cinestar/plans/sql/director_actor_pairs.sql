-- uses: current
, directors AS (
    SELECT DISTINCT movie_id, person_id FROM movie_crew
    WHERE person_id IS NOT NULL AND regexp_matches(job, '^\s*director\s*$', 'i')
),
actors AS (SELECT DISTINCT movie_id, person_id FROM movie_cast WHERE person_id IS NOT NULL)
SELECT d.person_id AS director_id, a.person_id AS actor_id, count(*) AS movies, sum(m.revenue) AS revenue
FROM directors d JOIN actors a USING (movie_id) JOIN cur_movie m USING (movie_id)
WHERE d.person_id <> a.person_id
GROUP BY ALL
