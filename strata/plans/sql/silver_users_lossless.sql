-- User changes with only replayed copies dropped: per identical row (NULLs equal, landed_at
-- aside) the earliest-landed copy; user_name upper-cased afterwards.
SELECT user_id, upper(replace(user_name, 'ß', 'SS')) AS user_name, country, plan, updated_at, landed_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY user_id, user_name, country, plan, updated_at, _rescued_data
        ORDER BY landed_at) AS rn
      FROM user_changes)
WHERE rn = 1
