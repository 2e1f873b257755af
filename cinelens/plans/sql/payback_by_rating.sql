SELECT rating_bucket,
       count(x) AS n_priced,
       avg(100.0 + 100.0 * x) AS avg_payback_index,
       avg(100.0 * x - 100.0) AS avg_roi_pct
FROM (SELECT CASE WHEN vote_average IS NULL OR isnan(vote_average) THEN NULL
            WHEN vote_average > 0 AND vote_average < 0.001
              THEN TRY_CAST(left(printf('%e', vote_average), 1) AS INTEGER)
            ELSE TRY_CAST(left(CAST(vote_average AS VARCHAR), 1) AS INTEGER) END AS rating_bucket,
             CASE WHEN budget <> 0 THEN CAST(revenue AS DOUBLE) / CAST(budget AS DOUBLE) END AS x
      FROM film_details WHERE status = 'Released')
GROUP BY rating_bucket
ORDER BY rating_bucket NULLS FIRST
