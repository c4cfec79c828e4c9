-- Each series' last row at or before 2026-03-31, with its definition's name.
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY node_address, property_id ORDER BY event_time DESC, seq DESC) AS rn
  FROM property_history WHERE event_time <= TIMESTAMPTZ '2026-03-31 00:00:00+00')
SELECT l.node_address, l.property_id, l.seq, l.event_time, l.uom, l.precision, l.scaled_value,
       l.float_value, l.formatted_value, d.property_name
FROM l LEFT JOIN (SELECT DISTINCT node_address, property_id, property_name FROM property_definitions) d
  ON l.node_address = d.node_address AND l.property_id = d.property_id
WHERE l.rn = 1
