SELECT "user", count(url) AS cnt FROM click_events GROUP BY "user"
