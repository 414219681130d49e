WITH l AS (SELECT line_id, regexp_replace(line, '\r$', '') AS raw FROM click_csv_lines),
f AS (
  SELECT line_id, string_split(raw, ',') AS parts FROM l
  WHERE NOT regexp_matches(raw, '^\s*$') AND regexp_replace(raw, '^\s+|\s+$', '', 'g') <> 'user,url,ts'
),
p AS (
  SELECT line_id, len(parts) AS nf,
         regexp_replace(parts[1], '^[ \t]+|[ \t]+$', '', 'g') AS u,
         regexp_replace(parts[2], '^[ \t]+|[ \t]+$', '', 'g') AS url,
         regexp_replace(parts[3], '^[ \t]+|[ \t]+$', '', 'g') AS t
  FROM f
),
h AS (
  SELECT 'csv' AS source, line_id AS source_id, u AS "user", url, TRY_CAST(t AS BIGINT) AS ts FROM p
  WHERE nf = 3 AND u <> '' AND regexp_matches(t, '^-?[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'stream', seq, "user", url, ts FROM click_events
)
SELECT source, source_id, "user", url, ts, CAST(epoch_ms(ts) AS DATE) AS day FROM h
