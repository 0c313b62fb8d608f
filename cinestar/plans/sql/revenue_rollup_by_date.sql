-- uses: lookups calendar current star
, per_cell_movie AS (
    SELECT date_year, date_quarter, date_month_num,
           grouping(date_year) AS gy, grouping(date_quarter) AS gq, grouping(date_month_num) AS gm,
           movie_bk, max(revenue) AS revenue
    FROM star
    GROUP BY GROUPING SETS ((date_year, date_quarter, date_month_num, movie_bk),
                            (date_year, date_quarter, movie_bk), (date_year, movie_bk), (movie_bk))
)
SELECT CASE WHEN gy = 1 THEN 'all' WHEN gq = 1 THEN 'year' WHEN gm = 1 THEN 'quarter' ELSE 'month' END AS level,
       date_year, date_quarter, date_month_num, count(*) AS movies, sum(revenue) AS revenue
FROM per_cell_movie GROUP BY level, date_year, date_quarter, date_month_num
