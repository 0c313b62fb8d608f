-- Reference records parsed from the delivered lines, and the conformed
-- lookup: one row per (feed, id), the latest delivery winning.
feed_json AS (
    SELECT feed, file_name, landed_at, line_no, line,
           CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' ELSE false END AS parsed
    FROM ref_feed WHERE feed IN ('country', 'department') AND trim(line) <> ''
),
feed_json_fields AS (
    SELECT feed, file_name, landed_at, line_no, line, parsed,
           CASE WHEN parsed THEN json_extract_string(line, CASE feed WHEN 'country' THEN '$.country_id' ELSE '$.department_id' END) END AS id_text,
           CASE WHEN parsed AND feed = 'country' THEN json_extract_string(line, '$.country_iso_code') END AS code,
           CASE WHEN parsed THEN json_extract_string(line, CASE feed WHEN 'country' THEN '$.country_name' ELSE '$.department_name' END) END AS name
    FROM feed_json
),
feed_xml AS (
    SELECT feed, file_name, landed_at, line_no, line,
           regexp_full_match(line, '\s*<row>.*</row>\s*') AS parsed,
           CASE feed WHEN 'gender' THEN 'gender_id' ELSE 'genre_id' END AS id_tag,
           CASE feed WHEN 'gender' THEN 'gender' ELSE 'genre_name' END AS name_tag
    FROM ref_feed WHERE feed IN ('gender', 'genre') AND (ltrim(line) LIKE '<row>%' OR ltrim(line) LIKE '<row %')
),
feed_xml_fields AS (
    SELECT feed, file_name, landed_at, line_no, line, parsed,
           CASE WHEN parsed AND strpos(line, '<' || id_tag || '>') > 0
                THEN regexp_extract(line, '<' || id_tag || '>(.*?)</' || id_tag || '>', 1) END AS id_text,
           NULL::VARCHAR AS code,
           CASE WHEN parsed AND strpos(line, '<' || name_tag || '>') > 0
                THEN replace(replace(replace(replace(replace(
                     regexp_extract(line, '<' || name_tag || '>(.*?)</' || name_tag || '>', 1),
                     '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS name
    FROM feed_xml
),
feed_csv AS (
    SELECT feed, file_name, landed_at, line_no, line, true AS parsed,
           regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*)(?:,("(?:[^"]|"")*"|[^,]*))?(?:,("(?:[^"]|"")*"|[^,]*))?', ['a', 'b', 'c']) AS f
    FROM ref_feed WHERE feed IN ('language', 'language_role') AND line_no > 1 AND line <> ''
),
feed_csv_unquoted AS (
    SELECT feed, file_name, landed_at, line_no, line, parsed,
           nullif(CASE WHEN f.a LIKE '"%' THEN replace(substr(f.a, 2, length(f.a) - 2), '""', '"') ELSE f.a END, '') AS a,
           nullif(CASE WHEN f.b LIKE '"%' THEN replace(substr(f.b, 2, length(f.b) - 2), '""', '"') ELSE f.b END, '') AS b,
           nullif(CASE WHEN f.c LIKE '"%' THEN replace(substr(f.c, 2, length(f.c) - 2), '""', '"') ELSE f.c END, '') AS c
    FROM feed_csv
),
feed_csv_fields AS (
    SELECT feed, file_name, landed_at, line_no, line, parsed, a AS id_text,
           CASE WHEN feed = 'language' THEN b END AS code,
           CASE WHEN feed = 'language' THEN c ELSE b END AS name
    FROM feed_csv_unquoted
),
feed_records AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(id_text, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?[0-9]+')
                   THEN TRY_CAST(regexp_replace(id_text, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END AS id
    FROM (SELECT * FROM feed_json_fields UNION ALL SELECT * FROM feed_xml_fields UNION ALL SELECT * FROM feed_csv_fields)
),
lookups AS (
    SELECT feed, id, code, name FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY landed_at DESC, line_no DESC) AS rn
        FROM feed_records WHERE parsed AND id IS NOT NULL
    ) WHERE rn = 1
)
