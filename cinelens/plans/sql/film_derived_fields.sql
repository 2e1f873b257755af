SELECT id,
       d * 10 AS decade,
       CAST(d AS VARCHAR) || '0-' || CAST(d AS VARCHAR) || '9' AS decade_label,
       b AS rating_bucket,
       CASE WHEN b = 0 THEN '0' ELSE CAST(b AS VARCHAR) || '.*' END AS rating_label,
       CAST(coalesce(len(spoken_languages), -1) AS INTEGER) AS n_languages,
       100.0 + 100.0 * x AS payback_index,
       100.0 * x - 100.0 AS roi_pct
FROM (SELECT *,
             TRY_CAST(left(release_date, 3) AS INTEGER) AS d,
             CASE WHEN vote_average IS NULL OR isnan(vote_average) THEN NULL
            WHEN vote_average > 0 AND vote_average < 0.001
              THEN TRY_CAST(left(printf('%e', vote_average), 1) AS INTEGER)
            ELSE TRY_CAST(left(CAST(vote_average AS VARCHAR), 1) AS INTEGER) END AS b,
             CASE WHEN budget <> 0 THEN CAST(revenue AS DOUBLE) / CAST(budget AS DOUBLE) END AS x
      FROM film_details)
