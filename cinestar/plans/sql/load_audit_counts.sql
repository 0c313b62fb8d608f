-- uses: lookups calendar current star
SELECT 'datedim' AS table_name, (SELECT count(*) FROM cal_parsed) AS rows_read, (SELECT count(*) FROM datedim) AS rows_written,
       (SELECT count(*) FROM cal_parsed WHERE reason IS NOT NULL) AS rows_rejected
UNION ALL SELECT 'moviedim', (SELECT count(*) FROM movie_cand), (SELECT count(*) FROM moviedim), (SELECT count(*) FROM movie_cand_checked WHERE reason IS NOT NULL)
UNION ALL SELECT 'persondim', (SELECT count(*) FROM person_cand), (SELECT count(*) FROM persondim), (SELECT count(*) FROM person_cand_checked WHERE reason IS NOT NULL)
UNION ALL SELECT 'productiondim', (SELECT count(*) FROM production_cand), (SELECT count(*) FROM productiondim), (SELECT count(*) FROM production_cand_checked WHERE reason IS NOT NULL)
UNION ALL SELECT 'moviesfact', (SELECT count(*) FROM fact_combos), (SELECT count(*) FROM moviesfact), (SELECT count(*) FROM fact_combos WHERE reason IS NOT NULL)
