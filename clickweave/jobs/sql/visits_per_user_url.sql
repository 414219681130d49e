SELECT "user", url, count(*) AS cnt FROM click_events WHERE url IS NOT NULL GROUP BY 1, 2
