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
  SELECT u AS "user", CAST(floor(CAST(trunc(TRY_CAST(t AS BIGINT) / 1000) AS BIGINT) / 3600.0) AS BIGINT) AS e FROM p
  WHERE nf = 3 AND u <> '' AND regexp_matches(t, '^-?[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
ep AS (SELECT DISTINCT e FROM v),
per AS (SELECT "user", e, count(*) AS c FROM v GROUP BY 1, 2),
cum AS (SELECT ep.e, per."user", sum(per.c) AS cnt FROM ep JOIN per ON per.e <= ep.e GROUP BY 1, 2),
rk AS (
  SELECT e, "user", cnt, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, "user") AS row_num
  FROM cum QUALIFY row_num <= 2
),
cmp AS (
  SELECT e, row_num, "user", cnt,
         lag("user") OVER (PARTITION BY row_num ORDER BY e) AS ou,
         lag(cnt) OVER (PARTITION BY row_num ORDER BY e) AS oc,
         lag(e) OVER (PARTITION BY row_num ORDER BY e) AS oe
  FROM rk
)
SELECT (e + 1) * 3600000 AS epoch_end, '+I' AS op, CAST(row_num AS INTEGER) AS row_num, 1 AS ord, "user", CAST(cnt AS BIGINT) AS cnt
FROM cmp WHERE oe IS NULL
UNION ALL
SELECT (e + 1) * 3600000, '-U', CAST(row_num AS INTEGER), 1, ou, CAST(oc AS BIGINT)
FROM cmp WHERE oe IS NOT NULL AND (ou <> "user" OR oc <> cnt)
UNION ALL
SELECT (e + 1) * 3600000, '+U', CAST(row_num AS INTEGER), 2, "user", CAST(cnt AS BIGINT)
FROM cmp WHERE oe IS NOT NULL AND (ou <> "user" OR oc <> cnt)
