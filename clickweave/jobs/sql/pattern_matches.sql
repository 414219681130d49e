WITH p AS (
  SELECT seq, user_id, action, lag(action) OVER (PARTITION BY user_id ORDER BY seq) AS prev FROM user_actions
),
w AS (SELECT valid_from, max(rule_id) AS rule_id FROM pattern_rules GROUP BY valid_from),
r AS (SELECT w.valid_from, p.rule_id, p.action1, p.action2 FROM w JOIN pattern_rules p ON p.rule_id = w.rule_id)
SELECT p.seq, p.user_id, r.rule_id, r.action1, r.action2
FROM p ASOF JOIN r ON p.seq >= r.valid_from
WHERE p.prev = r.action1 AND p.action = r.action2
