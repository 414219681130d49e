WITH l AS (SELECT line_id, regexp_replace(line, '\r$', '') AS raw FROM click_csv_lines),
f AS (
  SELECT line_id, string_split(raw, ',') AS parts FROM l
  WHERE NOT regexp_matches(raw, '^\s*$') AND regexp_replace(raw, '^\s+|\s+$', '', 'g') <> 'user,url,ts'
),
p AS (
  SELECT line_id, len(parts) AS nf,
         regexp_replace(parts[1], '^[ \t]+|[ \t]+$', '', 'g') AS u,
         regexp_replace(parts[3], '^[ \t]+|[ \t]+$', '', 'g') AS t
  FROM f
),
v AS (
  SELECT u AS "user" FROM p
  WHERE nf = 3 AND u <> '' AND regexp_matches(t, '^-?[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT "user", cnt, CAST(row_num AS INTEGER) AS row_num FROM (
  SELECT "user", cnt, row_number() OVER (ORDER BY cnt DESC, "user") AS row_num
  FROM (SELECT "user", count(*) AS cnt FROM v GROUP BY "user")
) WHERE row_num <= 2
