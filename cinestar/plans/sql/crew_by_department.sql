-- uses: lookups
, crew_rows AS (SELECT DISTINCT movie_id, person_id, department_id, job FROM movie_crew)
SELECT c.department_id, any_value(l.name) AS department_name, count(*) AS credits,
       count(DISTINCT c.person_id) AS people, count(DISTINCT c.movie_id) AS movies, count(DISTINCT c.job) AS jobs
FROM crew_rows c LEFT JOIN lookups l ON l.feed = 'department' AND l.id = c.department_id
GROUP BY c.department_id
