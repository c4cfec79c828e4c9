-- Pearson correlation of daily means between properties of one node, with at least 3 shared days.
WITH d AS (
  SELECT node_address, property_id, CAST(timezone('UTC', event_time) AS DATE) AS day, avg(float_value) AS m
  FROM property_history WHERE float_value IS NOT NULL GROUP BY ALL),
p AS (
  SELECT a.node_address, a.property_id AS property_a, b.property_id AS property_b, a.m AS ma, b.m AS mb
  FROM d a JOIN d b ON a.node_address = b.node_address AND a.day = b.day AND a.property_id < b.property_id),
s AS (
  SELECT node_address, property_a, property_b, count(*) AS n_days,
         covar_samp(ma, mb) AS c, stddev_samp(ma) AS sa, stddev_samp(mb) AS sb,
         min(ma) < max(ma) AS va, min(mb) < max(mb) AS vb
  FROM p GROUP BY ALL)
SELECT node_address, property_a, property_b, n_days,
       CASE WHEN va AND vb THEN greatest(least(c / (sa * sb), 1.0), -1.0) END AS r
FROM s WHERE n_days >= 3
