-- Per-series update rate, rows projected over 24 hours and the 20000-row cap check.
WITH c AS (
  SELECT node_address, property_id, count(*) AS row_count,
         min(event_time) AS first_time, max(event_time) AS last_time
  FROM property_history GROUP BY node_address, property_id),
r AS (
  SELECT *, CASE WHEN last_time > first_time THEN
           row_count / ((epoch_us(last_time) - epoch_us(first_time)) / 3600000000.0) END AS per_hour
  FROM c)
SELECT node_address, property_id, row_count, first_time, last_time, per_hour,
       per_hour * 24 AS projected_rows, per_hour * 24 > 20000 AS over_cap
FROM r
