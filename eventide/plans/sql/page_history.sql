-- Rows from 2026-03-01 to 2026-03-31 with their 24-hour page; a row at the end joins the last page.
SELECT *, CAST(least(floor((epoch_us(event_time) - epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00')) / 86400000000), 29) AS INTEGER) AS page
FROM property_history
WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND event_time <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
