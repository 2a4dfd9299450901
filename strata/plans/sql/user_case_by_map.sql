-- user_name upper-cased, country lower-cased, everything else unchanged.
SELECT user_id, upper(replace(user_name, 'ß', 'SS')) AS user_name, lower(country) AS country,
       plan, updated_at, landed_at, _rescued_data
FROM user_changes
