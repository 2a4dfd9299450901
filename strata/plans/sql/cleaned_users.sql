-- The latest change of each user with the name in upper case.
SELECT * EXCLUDE _rescued_data REPLACE (upper(replace(user_name, 'ß', 'SS')) AS user_name) FROM ({latest_user_change})
