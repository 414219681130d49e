WITH n AS (SELECT *, (row_number() OVER (PARTITION BY class_id ORDER BY seq) - 1) // 2 + 1 AS win FROM class_scores)
SELECT class_id, win, arg_min(name, seq) AS name, CAST(sum(score) AS BIGINT) AS score
FROM n GROUP BY class_id, win HAVING count(*) = 2
