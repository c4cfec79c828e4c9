-- Per series: last row before 2026-03-10 and first row after 2026-03-20, by (event_time, seq).
WITH b AS (
  SELECT *, 'before' AS side,
         row_number() OVER (PARTITION BY node_address, property_id ORDER BY event_time DESC, seq DESC) AS rn
  FROM property_history WHERE event_time < TIMESTAMPTZ '2026-03-10 00:00:00+00'),
a AS (
  SELECT *, 'after' AS side,
         row_number() OVER (PARTITION BY node_address, property_id ORDER BY event_time, seq) AS rn
  FROM property_history WHERE event_time > TIMESTAMPTZ '2026-03-20 00:00:00+00')
SELECT * EXCLUDE (rn) FROM b WHERE rn = 1
UNION ALL
SELECT * EXCLUDE (rn) FROM a WHERE rn = 1
