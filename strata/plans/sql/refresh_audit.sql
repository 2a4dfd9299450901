-- Rows of each source table in bronze, silver and gold after a full refresh.
WITH counts AS (
  SELECT 'listens' AS source_table, (SELECT count(*) FROM listens) AS landed_rows, count(*) AS silver_rows,
         count(*) FILTER (stream_id IS NULL OR stream_timestamp IS NULL) AS rejected_rows,
         (SELECT count(*) FROM ({plays_latest})) AS gold_rows
  FROM (SELECT DISTINCT * EXCLUDE landed_at FROM listens)
  UNION ALL
  SELECT 'user_changes', (SELECT count(*) FROM user_changes), count(*),
         count(*) FILTER (user_id IS NULL OR updated_at IS NULL), (SELECT count(*) FROM ({users_history}))
  FROM (SELECT DISTINCT * EXCLUDE landed_at FROM user_changes)
  UNION ALL
  SELECT 'track_changes', (SELECT count(*) FROM track_changes), count(*),
         count(*) FILTER (track_id IS NULL OR updated_at IS NULL), (SELECT count(*) FROM ({tracks_history}))
  FROM (SELECT DISTINCT * EXCLUDE landed_at FROM track_changes)
  UNION ALL
  SELECT 'calendar_days', (SELECT count(*) FROM calendar_days), count(*),
         count(*) FILTER (date_key IS NULL OR "date" IS NULL), (SELECT count(*) FROM ({dates_history}))
  FROM (SELECT DISTINCT * EXCLUDE landed_at FROM calendar_days)
  UNION ALL
  SELECT 'artist_changes', (SELECT count(*) FROM artist_changes), count(*), NULL, NULL
  FROM (SELECT DISTINCT * EXCLUDE landed_at FROM artist_changes))
SELECT * FROM counts WHERE source_table IN (SELECT source_table FROM ingest_specs)
