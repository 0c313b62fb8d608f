-- uses: lookups calendar current star
SELECT 'datedim' AS target, (SELECT count(*) FROM datedim) AS rows
UNION ALL SELECT 'moviedim', (SELECT count(*) FROM moviedim)
UNION ALL SELECT 'persondim', (SELECT count(*) FROM persondim)
UNION ALL SELECT 'productiondim', (SELECT count(*) FROM productiondim)
UNION ALL SELECT 'moviesfact', (SELECT count(*) FROM moviesfact)
