WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM click_events
),
k AS (
  SELECT url, CAST(floor(ts / 10000.0) AS BIGINT) * 10000 AS window_start, wm FROM w WHERE url IS NOT NULL
)
SELECT url, count(*) AS cnt, window_start, window_start + 10000 AS window_end
FROM k WHERE wm IS NULL OR window_start + 10000 - 1 > wm
GROUP BY url, window_start
