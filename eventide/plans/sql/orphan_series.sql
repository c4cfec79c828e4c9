-- Series with history rows but no definition with exactly the same key.
SELECT h.node_address, h.property_id,
       count(*) AS row_count, min(h.event_time) AS first_time, max(h.event_time) AS last_time
FROM property_history h
WHERE NOT EXISTS (
  SELECT 1 FROM property_definitions d
  WHERE d.node_address = h.node_address AND d.property_id = h.property_id)
GROUP BY h.node_address, h.property_id
