WITH rows AS (
    SELECT 'movie' AS table_name, indate, movie_id FROM movie
    UNION ALL SELECT 'person', indate, NULL FROM person
    UNION ALL SELECT 'production_company', indate, NULL FROM production_company
    UNION ALL SELECT 'movie_cast', indate, movie_id FROM movie_cast
    UNION ALL SELECT 'movie_crew', indate, movie_id FROM movie_crew
    UNION ALL SELECT 'movie_genres', indate, movie_id FROM movie_genres
    UNION ALL SELECT 'movie_company', indate, movie_id FROM movie_company
    UNION ALL SELECT 'movie_languages', indate, movie_id FROM movie_languages
    UNION ALL SELECT 'production_country', indate, movie_id FROM production_country
)
SELECT table_name, CAST(indate AS DATE) AS day, count(*) AS rows,
       CASE WHEN table_name IN ('person', 'production_company') THEN NULL ELSE count(DISTINCT movie_id) END AS movies
FROM rows WHERE indate IS NOT NULL GROUP BY 1, 2
