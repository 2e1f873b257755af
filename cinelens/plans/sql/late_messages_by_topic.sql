WITH ranked AS (
  SELECT topic, "partition", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM film_messages
)
SELECT topic, "partition",
       count(*) AS n_records,
       count(*) FILTER (WHERE "timestamp" < latest_before) AS n_late,
       max(CASE WHEN "timestamp" < latest_before
                THEN (epoch_us(latest_before) - epoch_us("timestamp")) / 1000000.0 END) AS max_lateness_seconds
FROM ranked
GROUP BY topic, "partition"
ORDER BY topic, "partition"
