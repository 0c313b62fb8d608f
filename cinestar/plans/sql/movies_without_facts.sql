-- uses: lookups calendar current star
SELECT m.movie_id, m.title, m.revenue,
       CASE WHEN m.movie_id NOT IN (SELECT movie_bk FROM moviedim) THEN 'movie'
            WHEN m.movie_id NOT IN (SELECT c.movie_id FROM movie_cast c JOIN persondim p ON p.person_bk = c.person_id WHERE c.movie_id IS NOT NULL) THEN 'person'
            WHEN m.movie_id NOT IN (SELECT c.movie_id FROM movie_company c JOIN productiondim p ON p.production_bk = c.company_id WHERE c.movie_id IS NOT NULL) THEN 'company'
            ELSE 'date' END AS reason
FROM cur_movie m
WHERE m.movie_id NOT IN (SELECT movie_id FROM fact_combos WHERE reason IS NULL)
