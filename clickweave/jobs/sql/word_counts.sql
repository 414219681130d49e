WITH l AS (SELECT line_id, regexp_replace(line, '\r$', '') AS nocr FROM word_lines),
t AS (SELECT line_id, nocr, regexp_replace(nocr, ' +$', '') AS tr FROM l),
tok AS (
  SELECT unnest(CASE WHEN tr = '' AND nocr <> '' THEN []::VARCHAR[] ELSE string_split(tr, ' ') END) AS word FROM t
)
SELECT word, count(*) AS cnt FROM tok GROUP BY word
