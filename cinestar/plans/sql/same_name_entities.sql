-- uses: current
, named AS (
    SELECT table_name, id, trim(regexp_replace(lower(nfc_normalize(name)),
        '[\x{0009}-\x{000d}\x{0020}\x{0085}\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS name
    FROM (SELECT 'person' AS table_name, person_id AS id, person_name AS name FROM cur_person
          UNION ALL SELECT 'production_company', company_id, company_name FROM cur_company)
),
counted AS (
    SELECT table_name, id, min(id) OVER w AS first_id, count(*) OVER w AS ids
    FROM named WHERE name <> '' WINDOW w AS (PARTITION BY table_name, name)
)
SELECT * FROM counted WHERE ids > 1
