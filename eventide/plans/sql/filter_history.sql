-- History of node '0E 44 B7 1', properties TPW and CC, 2026-03-10 to 2026-03-12 inclusive.
SELECT * FROM property_history
WHERE node_address IN ('0E 44 B7 1') AND property_id IN ('TPW', 'CC')
  AND event_time >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
  AND event_time <= TIMESTAMPTZ '2026-03-12 00:00:00+00'
