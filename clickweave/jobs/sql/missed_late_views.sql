WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM click_events
),
k AS (
  SELECT url, CAST(floor(ts / 10000.0) AS BIGINT) * 10000 AS window_start, wm FROM w WHERE url IS NOT NULL
),
c AS (
  SELECT url, window_start, count(*) AS full_cnt,
         count(*) FILTER (WHERE wm IS NULL OR window_start + 10000 - 1 > wm) AS live_cnt
  FROM k GROUP BY url, window_start
)
SELECT url, window_start, window_start + 10000 AS window_end, live_cnt, full_cnt FROM c WHERE live_cnt <> full_cnt
