WITH w AS (SELECT valid_from, max(rule_id) AS rule_id FROM pattern_rules GROUP BY valid_from),
r AS (SELECT w.valid_from, p.rule_id, p.action1, p.action2 FROM w JOIN pattern_rules p ON p.rule_id = w.rule_id)
SELECT a.seq, a.user_id, a.action, r.rule_id, r.action1, r.action2
FROM user_actions a ASOF LEFT JOIN r ON a.seq >= r.valid_from
