SELECT "user", cnt, CAST(row_num AS INTEGER) AS row_num FROM (
  SELECT "user", cnt, row_number() OVER (ORDER BY cnt DESC, "user") AS row_num
  FROM (SELECT "user", count(url) AS cnt FROM click_events GROUP BY "user")
) WHERE row_num <= 2
