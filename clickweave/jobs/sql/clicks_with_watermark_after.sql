SELECT seq, "user", url, ts, epoch_ms(ts) AS et,
       max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2001 AS wm
FROM click_events
