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
)
SELECT line_id,
  CASE WHEN nf <> 3 THEN 'field_count'
       WHEN u = '' THEN 'empty_user'
       ELSE 'bad_ts' END AS reason
FROM p
WHERE nf <> 3 OR u = '' OR NOT regexp_matches(t, '^-?[0-9]+$') OR TRY_CAST(t AS BIGINT) IS NULL
