WITH entries AS (
  SELECT crawl_id, page, CAST(position AS INTEGER) AS position, CAST(r.id AS BIGINT) AS id
  FROM (SELECT crawl_id, page, generate_subscripts(results, 1) AS position, unnest(results) AS r
        FROM listing_pages WHERE results IS NOT NULL)
)
SELECT e.crawl_id, e.page, e.position, f.*
FROM entries e JOIN film_details f ON f.id = e.id
