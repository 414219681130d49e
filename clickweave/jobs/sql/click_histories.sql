SELECT "user", list({'seq': seq, 'url': url, 'ts': ts} ORDER BY seq) AS history FROM click_events GROUP BY "user"
