WITH c AS (
  SELECT seq, "user", row_number() OVER (PARTITION BY "user" ORDER BY seq) AS n
  FROM click_events WHERE url IS NOT NULL
)
SELECT seq, 1 AS ord, '+I' AS op, "user", n AS cnt FROM c WHERE n = 1
UNION ALL SELECT seq, 1, '-U', "user", n - 1 FROM c WHERE n > 1
UNION ALL SELECT seq, 2, '+U', "user", n FROM c WHERE n > 1
