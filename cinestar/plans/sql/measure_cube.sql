-- uses: lookups calendar current star
, per_cell_movie AS (
    SELECT date_year, movie_genre, production_country,
           grouping(date_year) * 4 + grouping(movie_genre) * 2 + grouping(production_country) AS grouping_id,
           movie_bk, max(revenue) AS revenue, max(vote_count) AS vote_count,
           max(popularity) AS popularity, max(vote_average) AS vote_average
    FROM star
    GROUP BY GROUPING SETS (
        (date_year, movie_genre, production_country, movie_bk), (date_year, movie_genre, movie_bk),
        (date_year, production_country, movie_bk), (movie_genre, production_country, movie_bk),
        (date_year, movie_bk), (movie_genre, movie_bk), (production_country, movie_bk), (movie_bk))
)
SELECT date_year, movie_genre, production_country, CAST(grouping_id AS INTEGER) AS grouping_id,
       count(*) AS movies, sum(revenue) AS revenue, CAST(sum(vote_count) AS BIGINT) AS vote_count,
       avg(popularity) AS popularity, avg(vote_average) AS vote_average
FROM per_cell_movie GROUP BY date_year, movie_genre, production_country, grouping_id
