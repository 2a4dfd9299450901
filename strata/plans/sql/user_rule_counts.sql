-- Rows failing and passing rule1 (user_id is not NULL); a NULL predicate fails.
SELECT 'rule1' AS rule_name, 'user_id is not NULL' AS predicate,
       count(*) FILTER (WHERE NOT coalesce(user_id IS NOT NULL, false)) AS failed_rows,
       count(*) FILTER (WHERE coalesce(user_id IS NOT NULL, false)) AS passed_rows
FROM user_changes
