WITH copies AS (
  SELECT topic, "partition", "offset", count(*) AS copies
  FROM film_messages GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition",
       sum(copies) AS n_records,
       count(*) AS n_distinct_records,
       count(*) FILTER (WHERE copies > 1) AS n_redelivered_offsets,
       max(copies) AS max_copies,
       sum(copies) - count(*) AS n_extra_copies
FROM copies
GROUP BY topic, "partition"
ORDER BY topic, "partition"
