SELECT rating_bucket, avg(popularity) AS avg_popularity
FROM (SELECT CASE WHEN vote_average IS NULL OR isnan(vote_average) THEN NULL
            WHEN vote_average > 0 AND vote_average < 0.001
              THEN TRY_CAST(left(printf('%e', vote_average), 1) AS INTEGER)
            ELSE TRY_CAST(left(CAST(vote_average AS VARCHAR), 1) AS INTEGER) END AS rating_bucket, popularity
      FROM film_details WHERE status = 'Released')
GROUP BY rating_bucket
ORDER BY rating_bucket NULLS FIRST
