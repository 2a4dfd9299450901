-- Changes of plan between neighbouring versions of a user, per UTC month.
WITH versions AS (
  SELECT user_id, valid_from, plan, lag(plan) OVER w AS from_plan, row_number() OVER w AS n
  FROM ({users_history}) WINDOW w AS (PARTITION BY user_id ORDER BY valid_from))
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, from_plan, plan AS to_plan, count(*) AS moves,
       count(DISTINCT user_id) AS users
FROM versions WHERE n > 1 AND from_plan IS DISTINCT FROM plan
GROUP BY ALL
