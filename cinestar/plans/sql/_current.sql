-- Current version per id: latest indate (NULL oldest), ties broken by the whole row.
cur_movie AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY indate DESC NULLS LAST,
            title ASC NULLS FIRST, budget ASC NULLS FIRST, homepage ASC NULLS FIRST, overview ASC NULLS FIRST,
            popularity ASC NULLS FIRST, release_date ASC NULLS FIRST, revenue ASC NULLS FIRST,
            runtime ASC NULLS FIRST, movie_status ASC NULLS FIRST, tagline ASC NULLS FIRST,
            vote_average ASC NULLS FIRST, vote_count ASC NULLS FIRST) AS rn
        FROM movie
    ) WHERE rn = 1
),
cur_person AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY indate DESC NULLS LAST,
            person_name ASC NULLS FIRST) AS rn
        FROM person
    ) WHERE rn = 1
),
cur_company AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY indate DESC NULLS LAST,
            company_name ASC NULLS FIRST) AS rn
        FROM production_company
    ) WHERE rn = 1
)
