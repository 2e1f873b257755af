WITH crawls AS (
  SELECT crawl_id, row_number() OVER (ORDER BY min(fetched_at), crawl_id) AS n
  FROM listing_pages GROUP BY crawl_id
),
ranks AS (
  SELECT crawl_id, CAST(r.id AS BIGINT) AS id, min((page - 1) * 20 + position) AS rank
  FROM (SELECT crawl_id, page, generate_subscripts(results, 1) AS position, unnest(results) AS r
        FROM listing_pages)
  WHERE r.id IS NOT NULL GROUP BY ALL
),
dated AS (SELECT * FROM ranks JOIN crawls USING (crawl_id))
SELECT d.crawl_id, d.id, CAST(d.rank AS INTEGER) AS rank,
       CAST((SELECT b.rank FROM dated b WHERE b.id = d.id AND b.n = d.n - 1) AS INTEGER) AS previous_rank,
       CAST((SELECT min(b.rank) FROM dated b WHERE b.id = d.id AND b.n <= d.n) AS INTEGER) AS best_rank,
       (SELECT count(*) FROM dated b WHERE b.id = d.id AND b.n <= d.n) AS n_crawls
FROM dated d
