SELECT person_id, count(DISTINCT gender_id) AS genders, count(*) AS credit_rows,
       min(gender_id) AS min_gender_id, max(gender_id) AS max_gender_id
FROM movie_cast WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(DISTINCT gender_id) >= 2
