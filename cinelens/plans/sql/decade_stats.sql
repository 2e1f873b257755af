WITH dated AS (
  SELECT TRY_CAST(left(release_date, 3) AS INTEGER) AS d, vote_average
  FROM film_details
  WHERE status = 'Released'
)
SELECT d * 10 AS decade,
       CAST(d AS VARCHAR) || '0-' || CAST(d AS VARCHAR) || '9' AS decade_label,
       count(*) AS n_films,
       avg(vote_average) AS avg_rating
FROM dated
WHERE d IS NOT NULL
GROUP BY d
ORDER BY decade
