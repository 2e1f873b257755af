SELECT * FROM (
  SELECT c.name AS country, count(c.name) AS n_films, avg(vote_average) AS avg_rating
  FROM (SELECT unnest(production_countries) AS c, vote_average
        FROM film_details WHERE status = 'Released')
  GROUP BY c.name
  ORDER BY n_films DESC, country NULLS FIRST
  LIMIT 10
)
ORDER BY n_films, country NULLS FIRST
