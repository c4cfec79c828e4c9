-- Per-series row counts, rows since 2026-03-15 and longest texts in characters.
SELECT node_address, property_id,
       count(*) AS row_count,
       count(*) FILTER (WHERE event_time >= TIMESTAMPTZ '2026-03-15 00:00:00+00') AS rows_since,
       max(length(formatted_value)) AS max_formatted_len,
       max(length(associated_text)) AS max_associated_len
FROM property_history
GROUP BY node_address, property_id
