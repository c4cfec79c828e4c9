-- Each finite reading scored against the earlier readings of its series (k = 3, at least 5 earlier).
WITH r AS (
  SELECT seq, node_address, property_id, event_time, float_value FROM property_history
  WHERE float_value IS NOT NULL AND NOT isnan(float_value) AND NOT isinf(float_value)),
s AS (
  SELECT *, count(*) OVER w AS n_prior, avg(float_value) OVER w AS mean_prior,
         stddev_samp(float_value) OVER w AS sd_prior,
         min(float_value) OVER w AS lo, max(float_value) OVER w AS hi
  FROM r
  WINDOW w AS (PARTITION BY node_address, property_id ORDER BY event_time, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
z AS (
  SELECT *, CASE WHEN n_prior >= 5 AND lo < hi THEN (float_value - mean_prior) / sd_prior END AS z FROM s)
SELECT seq, node_address, property_id, event_time, float_value, n_prior, z, abs(z) > 3.0 AS is_outlier FROM z
