WITH entries AS (
  SELECT crawl_id, page, CAST(position AS INTEGER) AS position, CAST(r.id AS BIGINT) AS id
  FROM (SELECT crawl_id, page, generate_subscripts(results, 1) AS position, unnest(results) AS r
        FROM listing_pages WHERE results IS NOT NULL)
)
SELECT crawl_id, page, position, id
FROM entries e
WHERE e.id IS NULL OR NOT EXISTS (SELECT 1 FROM film_details f WHERE f.id = e.id)
