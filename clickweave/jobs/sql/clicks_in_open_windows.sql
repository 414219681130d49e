WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM click_events
)
SELECT seq, "user", url, ts, arrival_ms FROM w
WHERE wm IS NULL OR CAST(floor(ts / 10000.0) AS BIGINT) * 10000 + 10000 - 1 > wm
