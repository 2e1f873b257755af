WITH r AS (
  SELECT *,
         TRY_CAST(left(release_date, 3) AS INTEGER) AS d,
         CASE WHEN vote_average IS NULL OR isnan(vote_average) THEN NULL
            WHEN vote_average > 0 AND vote_average < 0.001
              THEN TRY_CAST(left(printf('%e', vote_average), 1) AS INTEGER)
            ELSE TRY_CAST(left(CAST(vote_average AS VARCHAR), 1) AS INTEGER) END AS b
  FROM film_details WHERE status = 'Released'
),
lang AS (
  SELECT original_language AS k, count(original_language) AS n, avg(vote_average) AS m,
         row_number() OVER (ORDER BY avg(vote_average) NULLS FIRST, original_language NULLS FIRST) AS p
  FROM r GROUP BY original_language
),
dec AS (
  SELECT CAST(d AS VARCHAR) || '0-' || CAST(d AS VARCHAR) || '9' AS k, count(*) AS n,
         avg(vote_average) AS m, row_number() OVER (ORDER BY d) AS p
  FROM r WHERE d IS NOT NULL GROUP BY d
),
genre AS (
  SELECT g.name AS k, count(g.name) AS n, avg(popularity) AS m,
         row_number() OVER (ORDER BY count(g.name), g.name NULLS FIRST) AS p_count,
         row_number() OVER (ORDER BY avg(popularity) NULLS FIRST, g.name NULLS FIRST) AS p_mean
  FROM (SELECT unnest(genres) AS g, popularity FROM r) GROUP BY g.name
),
languages AS (
  SELECT CAST(coalesce(len(spoken_languages), -1) AS INTEGER) AS k,
         avg(CAST(budget AS DOUBLE)) / 1000000.0 AS m,
         row_number() OVER (ORDER BY CAST(coalesce(len(spoken_languages), -1) AS INTEGER)) AS p
  FROM r GROUP BY 1
),
country AS (
  SELECT *, row_number() OVER (ORDER BY n, k NULLS FIRST) AS p FROM (
    SELECT c.name AS k, count(c.name) AS n, avg(vote_average) AS m
    FROM (SELECT unnest(production_countries) AS c, vote_average FROM r)
    GROUP BY c.name ORDER BY n DESC, k NULLS FIRST LIMIT 10)
),
rating AS (
  SELECT CASE WHEN b = 0 THEN '0' ELSE CAST(b AS VARCHAR) || '.*' END AS k,
         avg(popularity) AS m, sum(popularity) / NULLIF(count(b), 0) AS ppf,
         row_number() OVER (ORDER BY b NULLS FIRST) AS p
  FROM r GROUP BY b
),
bars AS (
  SELECT '1_1' AS chart, 'avg_rating' AS series, p, k AS x, m AS mean, NULL AS cnt, NULL AS scale FROM lang
  UNION ALL SELECT '1_2', 'n_films', p, k, NULL, n, 1.0 FROM lang
  UNION ALL SELECT '2', 'n_films', p, k, NULL, n, 500.0 FROM dec
  UNION ALL SELECT '2', 'avg_rating', p, k, m, NULL, NULL FROM dec
  UNION ALL SELECT '3_1', 'n_films', p_count, k, NULL, n, 1.0 FROM genre
  UNION ALL SELECT '3_2', 'avg_popularity', p_mean, k, m, NULL, NULL FROM genre
  UNION ALL SELECT '4_1', 'avg_budget', p, CAST(k AS VARCHAR), m, NULL, NULL FROM languages
  UNION ALL SELECT '5', 'avg_rating', p, k, m, NULL, NULL FROM country
  UNION ALL SELECT '5', 'n_films', p, k, NULL, n, 1000.0 FROM country
  UNION ALL SELECT '6', 'avg_popularity', p, k, m, NULL, NULL FROM rating
  UNION ALL SELECT '7', 'popularity_per_film', p, k, ppf, NULL, NULL FROM rating
)
SELECT chart, series, CAST(p AS INTEGER) AS position, x,
       CASE WHEN cnt IS NOT NULL THEN CAST(cnt AS DOUBLE) / scale
            WHEN mean IS NOT NULL THEN CAST(printf('%.1f', mean) AS DOUBLE) END AS y,
       CASE WHEN cnt IS NOT NULL THEN CAST(cnt AS VARCHAR)
            WHEN mean IS NOT NULL THEN printf('%.1f', mean) END AS label
FROM bars
ORDER BY chart, series, position
