SELECT id, count(*) AS n_rows, count(DISTINCT film_details) AS n_versions,
       count(*) - count(DISTINCT film_details) AS n_exact_repeats
FROM film_details
GROUP BY id
HAVING count(*) >= 2
