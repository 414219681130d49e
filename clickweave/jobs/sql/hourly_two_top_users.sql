WITH c AS (
  SELECT CAST(floor(ts / 3600000.0) AS BIGINT) * 3600000 AS window_start, "user", count(*) AS cnt
  FROM click_events WHERE url IS NOT NULL GROUP BY 1, 2
)
SELECT window_start, window_start + 3600000 AS window_end, "user", cnt, CAST(row_num AS INTEGER) AS row_num FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, "user") AS row_num FROM c
) WHERE row_num <= 2
