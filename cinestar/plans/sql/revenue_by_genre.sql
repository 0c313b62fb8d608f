-- uses: lookups current
, labelled AS (
    SELECT DISTINCT l.name AS genre_name, m.movie_id, m.revenue
    FROM (SELECT DISTINCT movie_id, genre_id FROM movie_genres WHERE movie_id IS NOT NULL AND genre_id IS NOT NULL) g
    JOIN cur_movie m ON m.movie_id = g.movie_id
    LEFT JOIN lookups l ON l.feed = 'genre' AND l.id = g.genre_id
)
SELECT genre_name, count(*) AS movies, sum(revenue) AS revenue FROM labelled GROUP BY genre_name
