-- uses: current
SELECT CAST(year(release_date) AS INTEGER) AS year, count(*) AS movies, sum(budget) AS budget, sum(revenue) AS revenue,
       sum(revenue) / sum(budget) AS ratio
FROM cur_movie WHERE release_date IS NOT NULL AND budget > 0 AND revenue > 0
GROUP BY 1
