SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, popularity
FROM (SELECT id, max(popularity) AS popularity FROM film_details GROUP BY id)
ORDER BY popularity DESC NULLS LAST, id
LIMIT 10000
