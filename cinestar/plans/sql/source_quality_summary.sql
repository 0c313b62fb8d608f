WITH known AS (SELECT DISTINCT movie_id FROM movie),
stats AS (
    SELECT 'movie' AS table_name, (SELECT count(*) FROM movie) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM movie)) AS d,
           (SELECT count(*) FROM movie WHERE indate IS NULL) AS null_indate, (SELECT count(*) FROM movie WHERE movie_id IS NULL) AS null_first_id, NULL::BIGINT AS unknown_movie
    UNION ALL SELECT 'person', (SELECT count(*) FROM person), (SELECT count(*) FROM (SELECT DISTINCT * FROM person)),
           (SELECT count(*) FROM person WHERE indate IS NULL), (SELECT count(*) FROM person WHERE person_id IS NULL), NULL
    UNION ALL SELECT 'production_company', (SELECT count(*) FROM production_company), (SELECT count(*) FROM (SELECT DISTINCT * FROM production_company)),
           (SELECT count(*) FROM production_company WHERE indate IS NULL), (SELECT count(*) FROM production_company WHERE company_id IS NULL), NULL
    UNION ALL SELECT 'movie_cast', (SELECT count(*) FROM movie_cast), (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_cast)),
           (SELECT count(*) FROM movie_cast WHERE indate IS NULL), (SELECT count(*) FROM movie_cast WHERE movie_id IS NULL),
           (SELECT count(*) FROM movie_cast WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM known))
    UNION ALL SELECT 'movie_crew', (SELECT count(*) FROM movie_crew), (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_crew)),
           (SELECT count(*) FROM movie_crew WHERE indate IS NULL), (SELECT count(*) FROM movie_crew WHERE movie_id IS NULL),
           (SELECT count(*) FROM movie_crew WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM known))
    UNION ALL SELECT 'movie_genres', (SELECT count(*) FROM movie_genres), (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_genres)),
           (SELECT count(*) FROM movie_genres WHERE indate IS NULL), (SELECT count(*) FROM movie_genres WHERE movie_id IS NULL),
           (SELECT count(*) FROM movie_genres WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM known))
    UNION ALL SELECT 'movie_company', (SELECT count(*) FROM movie_company), (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_company)),
           (SELECT count(*) FROM movie_company WHERE indate IS NULL), (SELECT count(*) FROM movie_company WHERE movie_id IS NULL),
           (SELECT count(*) FROM movie_company WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM known))
    UNION ALL SELECT 'movie_languages', (SELECT count(*) FROM movie_languages), (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_languages)),
           (SELECT count(*) FROM movie_languages WHERE indate IS NULL), (SELECT count(*) FROM movie_languages WHERE movie_id IS NULL),
           (SELECT count(*) FROM movie_languages WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM known))
    UNION ALL SELECT 'production_country', (SELECT count(*) FROM production_country), (SELECT count(*) FROM (SELECT DISTINCT * FROM production_country)),
           (SELECT count(*) FROM production_country WHERE indate IS NULL), (SELECT count(*) FROM production_country WHERE movie_id IS NULL),
           (SELECT count(*) FROM production_country WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM known))
)
SELECT table_name, rows, rows - d AS exact_repeats, null_indate, null_first_id, unknown_movie FROM stats
