WITH c AS (SELECT DISTINCT seq, "user", url, ts FROM click_events),
p AS (SELECT *, lag(ts) OVER w AS before, lag(url) OVER w AS origin FROM c WINDOW w AS (PARTITION BY "user" ORDER BY ts, seq)),
n AS (
  SELECT origin AS url, url AS next_url, count(*) AS cnt FROM p
  WHERE ts - before <= 1800000 AND url <> origin GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY cnt DESC, next_url) AS row_num,
    cnt / sum(cnt) OVER (PARTITION BY url) AS share
  FROM n
)
SELECT url, CAST(row_num AS INTEGER) AS row_num, next_url, cnt, share FROM r WHERE row_num <= 5
