WITH n AS (SELECT *, (row_number() OVER (PARTITION BY class_id ORDER BY seq) - 1) // 3 + 1 AS win FROM class_scores)
SELECT class_id, win, CAST(1000 + coalesce(sum(score), 0) AS BIGINT) AS total
FROM n GROUP BY class_id, win HAVING count(*) = 3
