-- Per node and stored local date: readings, finite readings and their statistics.
WITH v AS (
  SELECT node_id, CAST(substr(timestamp, 1, 10) AS DATE) AS day,
         CASE WHEN NOT isnan(value) AND NOT isinf(value) THEN value END AS fv
  FROM device_logs)
SELECT node_id, day, count(*) AS readings, count(fv) AS finite,
       avg(fv) AS mean_value, stddev_samp(fv) AS stddev_value, min(fv) AS min_value, max(fv) AS max_value
FROM v GROUP BY node_id, day
