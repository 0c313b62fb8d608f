-- Lines of at least 20 code points found in at least 3 documents stay only in
-- the largest doc_id that holds them; white space at both ends and the case of
-- A-Z don't tell lines apart.
WITH lines AS (
    SELECT doc_id, line, place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
         unnest(parts) WITH ORDINALITY AS cut(line, place)
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
repeated AS (
    SELECT key, max(doc_id) AS last
    FROM keyed
    WHERE length(key) >= 20
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (WHERE last <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE last IS NULL OR last = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key)
GROUP BY doc_id
