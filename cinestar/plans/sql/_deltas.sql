-- Each landed table's delta since its mark, up to the latest change overall.
run AS (
    SELECT max(m) AS run_time FROM (
        SELECT max(indate) AS m FROM movie UNION ALL SELECT max(indate) FROM person
        UNION ALL SELECT max(indate) FROM production_company UNION ALL SELECT max(indate) FROM movie_cast
        UNION ALL SELECT max(indate) FROM movie_crew UNION ALL SELECT max(indate) FROM movie_genres
        UNION ALL SELECT max(indate) FROM movie_company UNION ALL SELECT max(indate) FROM movie_languages
        UNION ALL SELECT max(indate) FROM production_country)
),
changes AS (
    SELECT 'movie' AS tablename, indate FROM movie UNION ALL SELECT 'person', indate FROM person
    UNION ALL SELECT 'productionCompany', indate FROM production_company UNION ALL SELECT 'movieCast', indate FROM movie_cast
    UNION ALL SELECT 'movieCrew', indate FROM movie_crew UNION ALL SELECT 'movieGenre', indate FROM movie_genres
    UNION ALL SELECT 'movieCompany', indate FROM movie_company UNION ALL SELECT 'movieLanguages', indate FROM movie_languages
    UNION ALL SELECT 'productionCountry', indate FROM production_country
),
delta_stats AS (
    SELECT c.tablename, count(*) AS rows, max(c.indate) AS max_indate
    FROM changes c LEFT JOIN meta_data m ON m.tablename = c.tablename, run
    WHERE c.indate IS NOT NULL AND (m.lastdate IS NULL OR c.indate > m.lastdate) AND c.indate <= run.run_time
    GROUP BY c.tablename
)
