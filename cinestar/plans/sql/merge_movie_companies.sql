SELECT movie_id, company_id, count(*) AS deliveries, min(indate) AS first_indate, max(indate) AS last_indate
FROM movie_company WHERE movie_id IS NOT NULL AND company_id IS NOT NULL GROUP BY movie_id, company_id
