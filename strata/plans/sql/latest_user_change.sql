-- Latest change per user: greatest updated_at (NULL last), then landed_at,
-- then the remaining columns in table order, NULL lowest.
SELECT user_id, user_name, country, plan, updated_at, landed_at, _rescued_data
FROM (SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, user_name DESC NULLS LAST,
                 country DESC NULLS LAST, plan DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
      FROM user_changes)
WHERE rn = 1
