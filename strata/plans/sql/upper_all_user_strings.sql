-- Every string column of user_changes upper-cased.  DuckDB upper-cases 'ß' to
-- 'ẞ'; the Unicode default full mapping gives 'SS', hence the replace.
SELECT user_id,
       upper(replace(user_name, 'ß', 'SS')) AS user_name,
       upper(replace(country, 'ß', 'SS')) AS country,
       upper(replace(plan, 'ß', 'SS')) AS plan,
       updated_at, landed_at,
       upper(replace(_rescued_data, 'ß', 'SS')) AS _rescued_data
FROM user_changes
