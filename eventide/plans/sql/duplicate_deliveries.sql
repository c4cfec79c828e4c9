-- Messages landed more than once, and whether all copies agree.
SELECT seq, count(*) AS copies,
       count(DISTINCT (received_at, feed, coalesce(payload, ''), payload IS NULL)) = 1 AS identical
FROM raw_events GROUP BY seq HAVING count(*) > 1
