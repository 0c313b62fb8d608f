-- uses: lookups calendar current star
SELECT movie_id, person_id, company_id, release_date, reason FROM fact_combos WHERE reason IS NOT NULL
