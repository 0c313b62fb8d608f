-- uses: lookups calendar current star
, companies AS (
    SELECT DISTINCT production_bk, movie_bk, revenue FROM star
),
languages AS (
    SELECT DISTINCT production_language, movie_bk, revenue FROM star
),
people AS (
    SELECT DISTINCT person_bk, movie_bk, revenue FROM star
),
movies AS (
    SELECT DISTINCT movie_bk, revenue FROM star
)
SELECT 'revenue_by_company' AS report, count(DISTINCT production_bk) AS rows, count(*) AS movies, sum(revenue) AS revenue FROM companies
UNION ALL SELECT 'revenue_by_language_type', count(DISTINCT coalesce(production_language, '')), count(*), sum(revenue) FROM languages
UNION ALL SELECT 'revenue_by_person', count(DISTINCT person_bk), count(*), sum(revenue) FROM people
UNION ALL SELECT 'movie_details', count(*), count(*), sum(revenue) FROM movies
