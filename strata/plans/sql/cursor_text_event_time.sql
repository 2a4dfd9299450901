-- The cursor text parsed with yyyy-MM-dd HH:mm:ss as a UTC instant; NULL when it does not match.
SELECT source_table, cdc, timezone('UTC', try_strptime(cdc, '%Y-%m-%d %H:%M:%S')) AS event_time
FROM cdc_cursors
