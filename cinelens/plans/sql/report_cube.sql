WITH keyed AS (
  SELECT original_language,
         TRY_CAST(left(release_date, 3) AS INTEGER) * 10 AS decade,
         CASE WHEN vote_average IS NULL OR isnan(vote_average) THEN NULL
              WHEN vote_average > 0 AND vote_average < 0.001
                THEN TRY_CAST(left(printf('%e', vote_average), 1) AS INTEGER)
              ELSE TRY_CAST(left(CAST(vote_average AS VARCHAR), 1) AS INTEGER) END AS rating_bucket,
         vote_average, popularity, budget
  FROM film_details
  WHERE status = 'Released'
)
SELECT grouping(original_language) = 0 AS by_language,
       grouping(decade) = 0 AS by_decade,
       grouping(rating_bucket) = 0 AS by_rating,
       original_language, decade, rating_bucket,
       count(*) AS n_films,
       avg(vote_average) AS avg_rating,
       avg(popularity) AS avg_popularity,
       avg(budget) AS avg_budget
FROM keyed
GROUP BY CUBE (original_language, decade, rating_bucket)
HAVING count(*) > 0
