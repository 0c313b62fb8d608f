WITH first_day AS (SELECT movie_id, CAST(min(indate) AS DATE) AS d FROM movie WHERE indate IS NOT NULL GROUP BY movie_id),
links AS (
    SELECT 'movie_cast' AS table_name, movie_id, indate FROM movie_cast
    UNION ALL SELECT 'movie_crew', movie_id, indate FROM movie_crew
    UNION ALL SELECT 'movie_genres', movie_id, indate FROM movie_genres
    UNION ALL SELECT 'movie_company', movie_id, indate FROM movie_company
    UNION ALL SELECT 'movie_languages', movie_id, indate FROM movie_languages
    UNION ALL SELECT 'production_country', movie_id, indate FROM production_country
),
late AS (
    SELECT l.table_name, count(*) AS late_rows, count(DISTINCT l.movie_id) AS late_movies
    FROM links l JOIN first_day f ON f.movie_id = l.movie_id
    WHERE l.indate IS NOT NULL AND CAST(l.indate AS DATE) > f.d GROUP BY l.table_name
)
SELECT t.table_name, coalesce(late_rows, 0) AS late_rows, coalesce(late_movies, 0) AS late_movies
FROM (VALUES ('movie_cast'), ('movie_crew'), ('movie_genres'), ('movie_company'), ('movie_languages'), ('production_country')) t(table_name)
LEFT JOIN late USING (table_name)
