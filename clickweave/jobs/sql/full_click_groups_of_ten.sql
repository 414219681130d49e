WITH n AS (SELECT *, row_number() OVER (ORDER BY seq) AS n FROM click_events),
full_groups AS (SELECT (count(*) // 10) * 10 AS delivered FROM click_events)
SELECT (n - 1) // 10 + 1 AS grp, CAST((n - 1) % 10 + 1 AS INTEGER) AS pos, seq, "user", url, ts
FROM n, full_groups WHERE n <= delivered
