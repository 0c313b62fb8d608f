-- uses: lookups
SELECT g.movie_id, g.genre_id, r.name AS genre_name
FROM movie_genres g
LEFT JOIN (SELECT id, name FROM feed_records WHERE feed = 'genre' AND parsed) r ON g.genre_id IS NOT DISTINCT FROM r.id
