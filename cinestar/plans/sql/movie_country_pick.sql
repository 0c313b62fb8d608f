-- uses: lookups
, pick AS (SELECT movie_id, max(country_id) AS country_id FROM production_country WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT p.movie_id, p.country_id, l.name AS country_name
FROM pick p LEFT JOIN lookups l ON l.feed = 'country' AND l.id = p.country_id
