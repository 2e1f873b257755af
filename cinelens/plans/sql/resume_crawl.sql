WITH due AS (
  SELECT crawl_id, CAST(page AS INTEGER) AS page
  FROM (SELECT DISTINCT crawl_id FROM listing_pages), range(1, 501) AS pages(page)
),
listed AS (
  SELECT crawl_id, page, CAST(r.id AS BIGINT) AS id
  FROM (SELECT crawl_id, page, unnest(results) AS r FROM listing_pages WHERE page BETWEEN 1 AND 500)
)
SELECT crawl_id, 'page' AS kind, page, CAST(NULL AS BIGINT) AS id
FROM due d
WHERE NOT EXISTS (SELECT 1 FROM listing_pages p
                  WHERE p.crawl_id = d.crawl_id AND p.page = d.page AND p.results IS NOT NULL)
UNION ALL
SELECT crawl_id, 'film' AS kind, min(page) AS page, id
FROM listed l
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM film_details f WHERE f.id = l.id)
GROUP BY crawl_id, id
