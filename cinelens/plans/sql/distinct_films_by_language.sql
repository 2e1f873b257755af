SELECT original_language, count(*) AS n_rows, count(DISTINCT id) AS n_distinct_films
FROM film_details
WHERE status = 'Released'
GROUP BY original_language
ORDER BY original_language NULLS FIRST
