-- uses: lookups calendar current star
SELECT table_name, bk, reason, count(*) AS rows FROM (
    SELECT 'moviedim' AS table_name, movie_bk AS bk, reason FROM movie_cand_checked WHERE reason IS NOT NULL
    UNION ALL SELECT 'persondim', person_bk, reason FROM person_cand_checked WHERE reason IS NOT NULL
    UNION ALL SELECT 'productiondim', production_bk, reason FROM production_cand_checked WHERE reason IS NOT NULL
) GROUP BY table_name, bk, reason
