-- The star: dimensions numbered by their stated orders, the fact resolved
-- to the highest key per business key, and the fact joined to its rows.
lang_pick AS (
    SELECT movie_id, language_id, language_role_id FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY language_role_id ASC NULLS LAST, language_id DESC NULLS LAST) AS rn
        FROM movie_languages WHERE movie_id IS NOT NULL
    ) WHERE rn = 1
),
country_pick AS (
    SELECT movie_id, country_id FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY country_id DESC NULLS LAST) AS rn
        FROM production_country WHERE movie_id IS NOT NULL
    ) WHERE rn = 1
),
gender_pick AS (
    SELECT person_id, gender_id FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY movie_id DESC NULLS LAST, cast_order DESC NULLS LAST, gender_id DESC NULLS LAST) AS rn
        FROM movie_cast WHERE person_id IS NOT NULL
    ) WHERE rn = 1
),
movie_cand AS (
    SELECT m.movie_id AS movie_bk, m.title AS movie_title, g.name AS movie_genre, l.code AS movie_language_code,
           m.runtime AS movie_runtime, m.budget AS movie_budget, m.overview AS movie_overview,
           m.release_date AS movie_release_date, mg.genre_id
    FROM cur_movie m
    LEFT JOIN (SELECT DISTINCT movie_id, genre_id FROM movie_genres WHERE movie_id IS NOT NULL) mg ON mg.movie_id = m.movie_id
    LEFT JOIN lookups g ON g.feed = 'genre' AND g.id = mg.genre_id
    LEFT JOIN lang_pick lp ON lp.movie_id = m.movie_id
    LEFT JOIN lookups l ON l.feed = 'language' AND l.id = lp.language_id
),
movie_cand_checked AS (
    SELECT *, CASE WHEN length(movie_title) > 300 THEN 'movie_title'
                   WHEN length(movie_genre) > 250 THEN 'movie_genre'
                   WHEN length(movie_language_code) > 250 THEN 'movie_language_code'
                   WHEN length(movie_overview) > 1000 THEN 'movie_overview' END AS reason
    FROM movie_cand
),
moviedim AS (
    SELECT row_number() OVER (ORDER BY movie_bk, genre_id NULLS FIRST) AS movie_pk,
           movie_bk, movie_title, movie_genre, movie_language_code, movie_runtime, movie_budget, movie_overview, movie_release_date
    FROM movie_cand_checked WHERE reason IS NULL
),
person_cand AS (
    SELECT p.person_id AS person_bk, p.person_name, coalesce(gl.name, 'Unspecified') AS person_gender,
           d.name AS person_department, coalesce(c.job, 'Actor') AS person_job,
           c.movie_id AS cm, c.department_id AS cd, c.job AS cj
    FROM cur_person p
    LEFT JOIN (SELECT DISTINCT person_id, movie_id, department_id, job FROM movie_crew WHERE person_id IS NOT NULL) c ON c.person_id = p.person_id
    LEFT JOIN lookups d ON d.feed = 'department' AND d.id = c.department_id
    LEFT JOIN gender_pick gp ON gp.person_id = p.person_id
    LEFT JOIN lookups gl ON gl.feed = 'gender' AND gl.id = gp.gender_id
),
person_cand_checked AS (
    SELECT *, CASE WHEN length(person_name) > 250 THEN 'person_name'
                   WHEN length(person_gender) > 250 THEN 'person_gender'
                   WHEN length(person_department) > 250 THEN 'person_department'
                   WHEN length(person_job) > 250 THEN 'person_job' END AS reason
    FROM person_cand
),
persondim AS (
    SELECT row_number() OVER (ORDER BY person_bk, cm NULLS FIRST, cd NULLS FIRST, cj NULLS FIRST) AS person_pk,
           person_bk, person_name, person_gender, person_department, person_job
    FROM person_cand_checked WHERE reason IS NULL
),
production_cand AS (
    SELECT c.company_id AS production_bk, c.company_name AS production_company,
           CASE WHEN k.movie_id IS NOT NULL THEN cn.name END AS production_country,
           CASE WHEN k.movie_id IS NOT NULL THEN lr.name END AS production_language,
           l.movie_id AS lm
    FROM cur_company c
    LEFT JOIN (SELECT DISTINCT company_id, movie_id FROM movie_company WHERE company_id IS NOT NULL) l ON l.company_id = c.company_id
    LEFT JOIN (SELECT DISTINCT movie_id FROM movie) k ON k.movie_id = l.movie_id
    LEFT JOIN country_pick cp ON cp.movie_id = l.movie_id
    LEFT JOIN lookups cn ON cn.feed = 'country' AND cn.id = cp.country_id
    LEFT JOIN lang_pick lp ON lp.movie_id = l.movie_id
    LEFT JOIN lookups lr ON lr.feed = 'language_role' AND lr.id = lp.language_role_id
),
production_cand_checked AS (
    SELECT *, CASE WHEN length(production_company) > 250 THEN 'production_company'
                   WHEN length(production_country) > 250 THEN 'production_country'
                   WHEN length(production_language) > 250 THEN 'production_language' END AS reason
    FROM production_cand
),
productiondim AS (
    SELECT row_number() OVER (ORDER BY production_bk, lm NULLS FIRST) AS production_pk,
           production_bk, production_company, production_country, production_language
    FROM production_cand_checked WHERE reason IS NULL
),
fact_combos AS (
    SELECT m.movie_id, c.person_id, co.company_id, m.release_date,
           mk.movie_sk, pk.person_sk, ck.production_sk, dk.date_sk,
           m.popularity, m.revenue, m.vote_count, m.vote_average,
           CASE WHEN mk.movie_sk IS NULL THEN 'movie' WHEN pk.person_sk IS NULL THEN 'person'
                WHEN ck.production_sk IS NULL THEN 'company' WHEN dk.date_sk IS NULL THEN 'date' END AS reason
    FROM cur_movie m
    JOIN (SELECT DISTINCT movie_id, person_id, character_name, gender_id, cast_order FROM movie_cast) c ON c.movie_id = m.movie_id
    JOIN (SELECT DISTINCT movie_id, company_id FROM movie_company) co ON co.movie_id = m.movie_id
    LEFT JOIN (SELECT movie_bk, max(movie_pk) AS movie_sk FROM moviedim GROUP BY movie_bk) mk ON mk.movie_bk = m.movie_id
    LEFT JOIN (SELECT person_bk, max(person_pk) AS person_sk FROM persondim GROUP BY person_bk) pk ON pk.person_bk = c.person_id
    LEFT JOIN (SELECT production_bk, max(production_pk) AS production_sk FROM productiondim GROUP BY production_bk) ck ON ck.production_bk = co.company_id
    LEFT JOIN (SELECT date_date, max(date_pk) AS date_sk FROM datedim WHERE date_date IS NOT NULL GROUP BY date_date) dk ON dk.date_date = m.release_date
),
moviesfact AS (
    SELECT movie_sk, person_sk, production_sk, date_sk, popularity, revenue, vote_count, vote_average
    FROM fact_combos WHERE reason IS NULL
),
star AS (
    SELECT f.*, md.movie_bk, md.movie_title, md.movie_genre, md.movie_language_code,
           pd.person_bk, pd.person_name, pd.person_gender, pd.person_department, pd.person_job,
           prd.production_bk, prd.production_company, prd.production_country, prd.production_language,
           dd.date_date, dd.date_year, dd.date_quarter, dd.date_month_num, dd.date_month_name
    FROM moviesfact f
    JOIN moviedim md ON md.movie_pk = f.movie_sk
    JOIN persondim pd ON pd.person_pk = f.person_sk
    JOIN productiondim prd ON prd.production_pk = f.production_sk
    JOIN datedim dd ON dd.date_pk = f.date_sk
)
