SELECT original_language,
       count(original_language) AS n_films,
       avg(vote_average) AS avg_rating
FROM film_details
WHERE status = 'Released'
GROUP BY original_language
ORDER BY avg_rating NULLS FIRST, original_language NULLS FIRST
