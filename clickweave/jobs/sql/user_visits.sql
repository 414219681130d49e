WITH c AS (SELECT DISTINCT seq, "user", url, ts FROM click_events),
p AS (SELECT *, lag(ts) OVER w AS before FROM c WINDOW w AS (PARTITION BY "user" ORDER BY ts, seq)),
s AS (
  SELECT *, sum(CASE WHEN ts - before <= 1800000 THEN 0 ELSE 1 END) OVER (PARTITION BY "user" ORDER BY ts, seq) AS visit
  FROM p
)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS clicks, count(DISTINCT url) AS pages,
  (array_agg(url ORDER BY ts, seq))[1] AS entry_url, (array_agg(url ORDER BY ts DESC, seq DESC))[1] AS exit_url
FROM s GROUP BY "user", visit
