SELECT "user", 'arrival' AS kind, arrival_ms AS at_ms FROM click_events
UNION ALL
SELECT DISTINCT "user", 'timer' AS kind, arrival_ms + 10000 AS at_ms FROM click_events
