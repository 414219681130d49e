WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM click_events
),
k AS (
  SELECT url, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 - i * 5000 AS window_start, wm
  FROM w, (VALUES (0), (1)) t(i) WHERE url IS NOT NULL
),
c AS (
  SELECT window_start, url, count(*) AS cnt FROM k
  WHERE wm IS NULL OR window_start + 10000 - 1 > wm GROUP BY 1, 2
)
SELECT window_start, window_start + 10000 AS window_end, url, cnt, CAST(row_num AS INTEGER) AS row_num FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS row_num FROM c
) WHERE row_num <= 2
