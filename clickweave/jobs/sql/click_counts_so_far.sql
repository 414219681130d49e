SELECT seq, "user", n, 'count:' || CAST(n AS VARCHAR) AS label FROM (
  SELECT seq, "user", row_number() OVER (PARTITION BY "user" ORDER BY seq) AS n FROM click_events
)
