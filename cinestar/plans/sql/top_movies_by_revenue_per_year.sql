-- uses: lookups calendar current star
, movies AS (SELECT DISTINCT date_year, movie_bk, movie_title, revenue FROM star WHERE revenue IS NOT NULL)
SELECT date_year, CAST(rank AS INTEGER) AS rank, movie_bk, movie_title, revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY date_year ORDER BY revenue DESC, movie_bk ASC) AS rank FROM movies
) WHERE rank <= 10
