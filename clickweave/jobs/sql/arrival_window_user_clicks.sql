SELECT CAST(floor(arrival_ms / 10000.0) AS BIGINT) * 10000 AS window_start, "user", count(*) AS cnt,
       CAST(floor(arrival_ms / 10000.0) AS BIGINT) * 10000 + 10000 AS window_end
FROM click_events GROUP BY 1, 2
