WITH f AS (SELECT "user", url AS first_url, row_number() OVER (PARTITION BY "user" ORDER BY seq) AS rn FROM click_events),
l AS (SELECT "user", ts AS last_ts, row_number() OVER (PARTITION BY "user" ORDER BY seq DESC) AS rn FROM click_events)
SELECT f."user", f.first_url, l.last_ts FROM f JOIN l ON f."user" = l."user" AND f.rn = 1 AND l.rn = 1
