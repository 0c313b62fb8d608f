SELECT 'movie' AS table_name, max(indate) AS max_indate, count(*) AS rows, count(*) - count(indate) AS null_indate_rows FROM movie
UNION ALL SELECT 'person', max(indate), count(*), count(*) - count(indate) FROM person
UNION ALL SELECT 'production_company', max(indate), count(*), count(*) - count(indate) FROM production_company
UNION ALL SELECT 'movie_cast', max(indate), count(*), count(*) - count(indate) FROM movie_cast
UNION ALL SELECT 'movie_crew', max(indate), count(*), count(*) - count(indate) FROM movie_crew
UNION ALL SELECT 'movie_genres', max(indate), count(*), count(*) - count(indate) FROM movie_genres
UNION ALL SELECT 'movie_company', max(indate), count(*), count(*) - count(indate) FROM movie_company
UNION ALL SELECT 'movie_languages', max(indate), count(*), count(*) - count(indate) FROM movie_languages
UNION ALL SELECT 'production_country', max(indate), count(*), count(*) - count(indate) FROM production_country
