-- Silver users: drop late rows, keep the first landed row per user, upper-case the name.
WITH inst AS (
  SELECT landed_at, max(updated_at) AS m FROM user_changes
  WHERE updated_at IS NOT NULL GROUP BY landed_at),
th AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM inst),
on_time AS (
  SELECT u.* FROM user_changes u LEFT JOIN th USING (landed_at)
  WHERE NOT (u.updated_at IS NOT NULL AND th.mb IS NOT NULL AND u.updated_at <= th.mb - INTERVAL 1 HOUR))
SELECT user_id, upper(replace(user_name, 'ß', 'SS')) AS user_name, country, plan, updated_at, landed_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY landed_at ASC, user_name DESC NULLS LAST, country DESC NULLS LAST, plan DESC NULLS LAST,
                 updated_at DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
      FROM on_time)
WHERE rn = 1
