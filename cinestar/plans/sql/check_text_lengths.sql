-- uses: current
SELECT 'movie' AS table_name, 'title' AS column_name, movie_id AS id, CAST(length(title) AS INTEGER) AS length FROM cur_movie WHERE length(title) > 300
UNION ALL SELECT 'movie', 'overview', movie_id, length(overview) FROM cur_movie WHERE length(overview) > 1000
UNION ALL SELECT 'person', 'person_name', person_id, length(person_name) FROM cur_person WHERE length(person_name) > 250
UNION ALL SELECT 'production_company', 'company_name', company_id, length(company_name) FROM cur_company WHERE length(company_name) > 250
