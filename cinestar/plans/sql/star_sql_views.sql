-- uses: lookups calendar current star
SELECT production_country, movie_language_code, count(DISTINCT movie_bk) AS movies,
       count(DISTINCT person_bk) AS persons, count(DISTINCT production_bk) AS companies,
       min(date_year) AS first_year, max(date_year) AS last_year
FROM star GROUP BY ALL
