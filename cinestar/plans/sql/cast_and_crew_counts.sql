WITH cast_rows AS (SELECT DISTINCT movie_id, person_id, character_name, gender_id, cast_order FROM movie_cast),
crew_rows AS (SELECT DISTINCT movie_id, person_id, department_id, job FROM movie_crew),
c AS (SELECT movie_id, count(*) AS n, count(DISTINCT person_id) AS p FROM cast_rows GROUP BY movie_id),
k AS (SELECT movie_id, count(*) AS n, count(DISTINCT person_id) AS p, count(DISTINCT department_id) AS d FROM crew_rows GROUP BY movie_id)
SELECT m.movie_id, coalesce(c.n, 0) AS cast_credits, coalesce(c.p, 0) AS cast_people,
       coalesce(k.n, 0) AS crew_credits, coalesce(k.p, 0) AS crew_people, coalesce(k.d, 0) AS departments
FROM (SELECT DISTINCT movie_id FROM movie) m LEFT JOIN c ON c.movie_id = m.movie_id LEFT JOIN k ON k.movie_id = m.movie_id
