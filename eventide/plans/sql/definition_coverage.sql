-- Stored rows against rows the history API returns, for series in either table.
WITH s AS (
  SELECT node_address, property_id, count(*) AS stored_rows
  FROM property_history GROUP BY node_address, property_id),
d AS (SELECT DISTINCT node_address, property_id FROM property_definitions)
SELECT coalesce(s.node_address, d.node_address) AS node_address,
       coalesce(s.property_id, d.property_id) AS property_id,
       coalesce(s.stored_rows, 0) AS stored_rows,
       CASE WHEN d.node_address IS NOT NULL THEN coalesce(s.stored_rows, 0) ELSE 0 END AS returned_rows,
       d.node_address IS NOT NULL AS has_definition,
       s.node_address IS NOT NULL AS has_history
FROM s FULL OUTER JOIN d
  ON s.node_address = d.node_address AND s.property_id = d.property_id
