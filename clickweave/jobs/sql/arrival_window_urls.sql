SELECT arrival_ms - arrival_ms % 10000 AS window_start, "user", arrival_ms - arrival_ms % 10000 + 10000 AS window_end,
  array_agg(url ORDER BY seq) AS urls, (array_agg(url ORDER BY seq DESC))[1] AS last_url
FROM click_events GROUP BY ALL
