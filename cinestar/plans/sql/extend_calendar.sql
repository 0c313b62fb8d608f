-- uses: lookups calendar current star
, days AS (
    SELECT CAST(unnest(generate_series(CAST(make_date(y, 1, 1) AS TIMESTAMP), CAST(make_date(y, 12, 31) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM (SELECT DISTINCT year(release_date) AS y FROM cur_movie WHERE release_date IS NOT NULL)
),
gained AS (
    SELECT d FROM days
    WHERE d NOT IN (SELECT date_date FROM datedim WHERE date_date IS NOT NULL)
      AND CAST(strftime(d, '%Y%m%d') AS INTEGER) NOT IN (SELECT date_pk FROM datedim WHERE date_pk IS NOT NULL AND date_date IS NOT NULL)
),
facts AS (
    SELECT year(release_date) AS y, count(DISTINCT movie_id) AS movies, count(*) AS facts
    FROM fact_combos WHERE reason = 'date' AND release_date IN (SELECT d FROM gained) GROUP BY 1
)
SELECT CAST(year(d) AS INTEGER) AS date_year, count(*) AS days, coalesce(any_value(movies), 0) AS movies, coalesce(any_value(facts), 0) AS facts
FROM gained LEFT JOIN facts ON y = year(d)
GROUP BY 1
