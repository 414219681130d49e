SELECT (n - 1) // 10 + 1 AS grp, CAST((n - 1) % 10 + 1 AS INTEGER) AS pos, seq, "user", url, ts FROM (
  SELECT *, row_number() OVER (ORDER BY seq) AS n FROM click_events
)
