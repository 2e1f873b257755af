WITH listed AS (
  SELECT crawl_id, r.id AS id, r.popularity AS popularity,
         (page - 1) * 20 + position AS listing_rank
  FROM (SELECT crawl_id, page, generate_subscripts(results, 1) AS position, unnest(results) AS r
        FROM listing_pages WHERE results IS NOT NULL)
  WHERE r.id IS NOT NULL
),
ranked AS (
  SELECT crawl_id,
         row_number() OVER (PARTITION BY crawl_id, id ORDER BY listing_rank) > 1 AS repeated,
         popularity > lag(popularity) OVER (PARTITION BY crawl_id ORDER BY listing_rank) AS inverted,
         abs(row_number() OVER (PARTITION BY crawl_id ORDER BY popularity DESC NULLS LAST, listing_rank)
             - row_number() OVER (PARTITION BY crawl_id ORDER BY listing_rank)) AS shift
  FROM listed
)
SELECT crawl_id,
       count(*) AS n_entries,
       count(*) FILTER (WHERE repeated) AS n_repeated,
       count(*) FILTER (WHERE inverted) AS n_inversions,
       max(shift) AS max_rank_shift,
       avg(shift) AS avg_rank_shift
FROM ranked
GROUP BY crawl_id
ORDER BY crawl_id
