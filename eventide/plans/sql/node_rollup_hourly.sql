-- Per node, property and UTC hour: rows, valued rows, min, max and mean value.
SELECT node_address, property_id, date_trunc('hour', timezone('UTC', event_time)) AS hour,
       count(*) AS row_count, count(float_value) AS valued,
       min(float_value) AS min_value, max(float_value) AS max_value, avg(float_value) AS mean_value
FROM property_history
GROUP BY ALL
