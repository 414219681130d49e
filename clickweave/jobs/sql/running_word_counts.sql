WITH l AS (SELECT line_id, regexp_replace(line, '\r$', '') AS nocr FROM word_lines),
t AS (
  SELECT line_id, CASE WHEN regexp_replace(nocr, ' +$', '') = '' AND nocr <> '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(nocr, ' +$', ''), ' ') END AS arr
  FROM l
),
tok AS (
  SELECT line_id, unnest(generate_series(1, len(arr))) AS pos, unnest(arr) AS word FROM t WHERE len(arr) > 0
)
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
FROM tok
