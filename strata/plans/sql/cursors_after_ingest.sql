-- Stored cursors after one run of every ingest spec; cursors of tables no spec names stay.
WITH summary AS (
WITH vals AS (
  SELECT 'user_changes' AS source_table, epoch_us(updated_at) AS v FROM user_changes
  UNION ALL SELECT 'track_changes', epoch_us(updated_at) FROM track_changes
  UNION ALL SELECT 'artist_changes', epoch_us(updated_at) FROM artist_changes
  UNION ALL SELECT 'listens', epoch_us(stream_timestamp) FROM listens
  UNION ALL SELECT 'calendar_days', epoch_us(CAST(date AS TIMESTAMP)) FROM calendar_days),
specs AS (
  SELECT s.spec_order, s.source_table, nullif(trim(s.from_date), '') AS from_date, c.cdc AS cursor_before,
         s.source_table = 'calendar_days' AS is_date
  FROM ingest_specs s LEFT JOIN cdc_cursors c USING (source_table)),
typed AS (
  SELECT *,
         epoch_us(CAST(from_date AS TIMESTAMP)) AS from_v,
         epoch_us(CAST(cursor_before AS TIMESTAMP)) AS before_v,
         epoch_us(CAST(coalesce(from_date, cursor_before) AS TIMESTAMP)) AS start_v
  FROM specs),
landed AS (
  SELECT t.spec_order,
         count(v) FILTER (WHERE t.start_v IS NULL OR v > t.start_v)
           + CASE WHEN t.start_v IS NULL THEN count(*) FILTER (WHERE v IS NULL) ELSE 0 END AS rows_landed,
         max(v) FILTER (WHERE t.start_v IS NULL OR v > t.start_v) AS landed_max
  FROM typed t LEFT JOIN vals USING (source_table)
  GROUP BY t.spec_order, t.start_v)
SELECT t.spec_order, t.source_table, l.rows_landed, t.cursor_before,
       CASE WHEN l.rows_landed > 0
                 AND NOT (t.from_date IS NOT NULL AND (t.before_v IS NULL OR t.from_v > t.before_v))
                 AND (t.before_v IS NULL OR l.landed_max > t.before_v)
            THEN CASE WHEN t.is_date THEN strftime(make_timestamp(l.landed_max), '%Y-%m-%d')
                      ELSE strftime(make_timestamp(l.landed_max), '%Y-%m-%d %H:%M:%S.%f') END
            ELSE t.cursor_before END AS cursor_after
FROM typed t JOIN landed l USING (spec_order)
)
SELECT source_table, cursor_after AS cdc FROM summary WHERE cursor_after IS NOT NULL
UNION ALL
SELECT c.source_table, c.cdc FROM cdc_cursors c
WHERE c.source_table NOT IN (SELECT source_table FROM ingest_specs)
