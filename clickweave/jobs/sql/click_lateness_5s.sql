WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS watermark
  FROM click_events
)
SELECT seq, "user", url, ts, watermark, watermark - ts AS lag_ms, coalesce(ts <= watermark, false) AS late FROM w
