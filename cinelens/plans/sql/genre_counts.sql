WITH elements AS (
  SELECT unnest(genres) AS g FROM film_details WHERE status = 'Released'
)
SELECT g.name AS genre, count(g.name) AS n_films
FROM elements
GROUP BY g.name
ORDER BY n_films, genre NULLS FIRST
