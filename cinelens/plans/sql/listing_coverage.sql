WITH entries AS (
  SELECT crawl_id, CAST(r.id AS BIGINT) AS id
  FROM (SELECT crawl_id, unnest(results) AS r FROM listing_pages WHERE results IS NOT NULL)
),
per_entry AS (
  SELECT crawl_id, count(*) AS n_entries, count(DISTINCT id) AS n_distinct_ids,
         count(*) FILTER (WHERE id IS NULL OR id NOT IN (SELECT id FROM film_details)) AS n_missing
  FROM entries GROUP BY crawl_id
),
per_page AS (
  SELECT crawl_id, count(*) AS n_pages, count(*) FILTER (WHERE results IS NULL) AS n_null_pages,
         min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
  FROM listing_pages GROUP BY crawl_id
)
SELECT p.crawl_id, p.n_pages, p.n_null_pages,
       coalesce(e.n_entries, 0) AS n_entries,
       coalesce(e.n_distinct_ids, 0) AS n_distinct_ids,
       coalesce(e.n_missing, 0) AS n_missing,
       p.first_fetched_at, p.last_fetched_at
FROM per_page p LEFT JOIN per_entry e USING (crawl_id)
ORDER BY p.crawl_id
