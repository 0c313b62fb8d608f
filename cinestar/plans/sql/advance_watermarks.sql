-- uses: deltas
, names AS (
    SELECT tablename FROM meta_data
    UNION SELECT * FROM (VALUES ('movie'), ('movieGenre'), ('movieCast'), ('movieCompany'), ('movieCrew'),
                                ('movieLanguages'), ('person'), ('productionCompany'), ('productionCountry')) t(tablename)
)
SELECT n.tablename, greatest(m.lastdate, d.max_indate) AS lastdate
FROM names n LEFT JOIN meta_data m ON m.tablename = n.tablename LEFT JOIN delta_stats d ON d.tablename = n.tablename
