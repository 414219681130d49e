SELECT seq, "user", url, ts,
       lag(seq) OVER w AS prev_seq, lag(url) OVER w AS prev_url, lag(ts) OVER w AS prev_ts
FROM click_events
WINDOW w AS (PARTITION BY "user" ORDER BY seq)
