-- uses: lookups
, pick AS (
    SELECT person_id, gender_id FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY movie_id DESC NULLS LAST, cast_order DESC NULLS LAST, gender_id DESC NULLS LAST) AS rn
        FROM movie_cast WHERE person_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT p.person_id, p.gender_id, coalesce(l.name, 'Unspecified') AS gender
FROM pick p LEFT JOIN lookups l ON l.feed = 'gender' AND l.id = p.gender_id
