-- Per series and UTC day: rows, valued rows, min, max and mean value.
SELECT node_address, property_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(*) AS row_count, count(float_value) AS valued,
       min(float_value) AS min_value, max(float_value) AS max_value, avg(float_value) AS mean_value
FROM property_history
GROUP BY ALL
