SELECT CAST(coalesce(len(spoken_languages), -1) AS INTEGER) AS n_languages,
       avg(CAST(budget AS DOUBLE)) AS avg_budget
FROM film_details
WHERE status = 'Released'
GROUP BY 1
ORDER BY 1
