-- uses: lookups current
SELECT g.movie_id, g.genre_id, m.title, l.name AS genre_name
FROM (SELECT DISTINCT movie_id, genre_id FROM movie_genres WHERE movie_id IS NOT NULL AND genre_id IS NOT NULL) g
LEFT JOIN cur_movie m ON m.movie_id = g.movie_id
LEFT JOIN lookups l ON l.feed = 'genre' AND l.id = g.genre_id
