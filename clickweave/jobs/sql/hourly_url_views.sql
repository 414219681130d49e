SELECT url, count(*) AS cnt, CAST(floor(ts / 3600000.0) AS BIGINT) * 3600000 AS window_start,
       CAST(floor(ts / 3600000.0) AS BIGINT) * 3600000 + 3600000 AS window_end
FROM click_events WHERE url IS NOT NULL GROUP BY url, 3
