-- History kept by a 14-day retention as of 2026-03-31.
SELECT * FROM property_history
WHERE event_time >= TIMESTAMPTZ '2026-03-17 00:00:00+00'
