-- uses: lookups calendar current star
SELECT DISTINCT movie_bk, movie_title, movie_genre, movie_language_code, date_date AS release_date,
       popularity, revenue, vote_count, vote_average
FROM star
