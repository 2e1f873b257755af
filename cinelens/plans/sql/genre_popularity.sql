WITH elements AS (
  SELECT unnest(genres) AS g, popularity FROM film_details WHERE status = 'Released'
)
SELECT g.name AS genre, avg(popularity) AS avg_popularity
FROM elements
GROUP BY g.name
ORDER BY avg_popularity NULLS FIRST, genre NULLS FIRST
