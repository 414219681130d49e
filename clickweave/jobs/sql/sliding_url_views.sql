WITH k AS (
  SELECT url, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 - i * 5000 AS window_start
  FROM click_events, (VALUES (0), (1)) t(i) WHERE url IS NOT NULL
)
SELECT url, count(*) AS cnt, window_start, window_start + 10000 AS window_end FROM k GROUP BY url, window_start
