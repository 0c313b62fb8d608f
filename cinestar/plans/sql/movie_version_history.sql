WITH versions AS (SELECT DISTINCT * FROM movie WHERE indate IS NOT NULL),
spans AS (
    SELECT movie_id, indate, lead(indate) OVER (PARTITION BY movie_id ORDER BY indate) AS valid_to
    FROM (SELECT DISTINCT movie_id, indate FROM versions)
)
SELECT v.* EXCLUDE (indate), v.indate AS valid_from, s.valid_to, s.valid_to IS NULL AS is_current
FROM versions v JOIN spans s ON s.movie_id = v.movie_id AND s.indate = v.indate
