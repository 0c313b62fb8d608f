-- uses: lookups
, refs AS (
    SELECT 'movie_cast' AS table_name, 'movie_id' AS column_name, 'movie' AS parent, movie_id AS value FROM movie_cast
    UNION ALL SELECT 'movie_crew', 'movie_id', 'movie', movie_id FROM movie_crew
    UNION ALL SELECT 'movie_genres', 'movie_id', 'movie', movie_id FROM movie_genres
    UNION ALL SELECT 'movie_company', 'movie_id', 'movie', movie_id FROM movie_company
    UNION ALL SELECT 'movie_languages', 'movie_id', 'movie', movie_id FROM movie_languages
    UNION ALL SELECT 'production_country', 'movie_id', 'movie', movie_id FROM production_country
    UNION ALL SELECT 'movie_cast', 'person_id', 'person', person_id FROM movie_cast
    UNION ALL SELECT 'movie_crew', 'person_id', 'person', person_id FROM movie_crew
    UNION ALL SELECT 'movie_company', 'company_id', 'production_company', company_id FROM movie_company
    UNION ALL SELECT 'movie_cast', 'gender_id', 'gender', gender_id FROM movie_cast
    UNION ALL SELECT 'movie_crew', 'department_id', 'department', department_id FROM movie_crew
    UNION ALL SELECT 'movie_genres', 'genre_id', 'genre', genre_id FROM movie_genres
    UNION ALL SELECT 'movie_languages', 'language_id', 'language', language_id FROM movie_languages
    UNION ALL SELECT 'movie_languages', 'language_role_id', 'language_role', language_role_id FROM movie_languages
    UNION ALL SELECT 'production_country', 'country_id', 'country', country_id FROM production_country
),
parents AS (
    SELECT 'movie' AS parent, movie_id AS value FROM movie
    UNION SELECT 'person', person_id FROM person
    UNION SELECT 'production_company', company_id FROM production_company
    UNION SELECT feed, id FROM lookups
)
SELECT table_name, column_name, value, count(*) AS rows
FROM refs r WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent = r.parent AND p.value = r.value)
GROUP BY table_name, column_name, value
