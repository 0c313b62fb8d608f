-- uses: calendar
, keyed AS (
    SELECT 'movie' AS table_name, movie_id AS key_value, count(*) AS rows, count(DISTINCT movie) AS distinct_rows FROM movie GROUP BY movie_id
    UNION ALL SELECT 'person', person_id, count(*), count(DISTINCT person) FROM person GROUP BY person_id
    UNION ALL SELECT 'production_company', company_id, count(*), count(DISTINCT production_company) FROM production_company GROUP BY company_id
    UNION ALL SELECT 'calendar_sheet', date_pk, count(*),
        count(DISTINCT struct_pack(dc, kc, yc, qc, mc, nc)) FROM cal_parsed WHERE reason IS NULL GROUP BY date_pk
)
SELECT table_name, CAST(key_value AS BIGINT) AS key_value, rows, distinct_rows FROM keyed WHERE key_value IS NULL OR rows > 1
