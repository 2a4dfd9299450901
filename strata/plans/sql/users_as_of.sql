-- Each user's version valid at 2026-04-01 00:00 UTC.
WITH staged AS (
  SELECT user_id, upper(replace(user_name, 'ß', 'SS')) AS user_name, country, plan, updated_at, landed_at
  FROM user_changes
  WHERE coalesce(user_id IS NOT NULL, false) AND updated_at IS NOT NULL),
survivors AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY user_id, updated_at
      ORDER BY landed_at DESC NULLS LAST, user_name DESC NULLS LAST, country DESC NULLS LAST,
               plan DESC NULLS LAST) AS rn
    FROM staged) WHERE rn = 1),
flagged AS (
  SELECT *, CASE WHEN lag(updated_at) OVER w IS NULL
                   OR lag(user_name) OVER w IS DISTINCT FROM user_name
                   OR lag(country) OVER w IS DISTINCT FROM country
                   OR lag(plan) OVER w IS DISTINCT FROM plan THEN 1 ELSE 0 END AS opens
  FROM survivors WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)),
versioned AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY updated_at ROWS UNBOUNDED PRECEDING) AS v
  FROM flagged),
versions AS (
  SELECT user_id, first(user_name ORDER BY updated_at) AS user_name, first(country ORDER BY updated_at) AS country,
         first(plan ORDER BY updated_at) AS plan, max(updated_at) AS updated_at, min(updated_at) AS valid_from
  FROM versioned GROUP BY user_id, v),
users_history AS (
  SELECT user_id, user_name, country, plan, updated_at, valid_from,
         lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
  FROM versions)
SELECT user_id, user_name, country, plan, valid_from, valid_to FROM users_history
WHERE valid_from <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2026-04-01 00:00:00+00' < valid_to)
