-- Plays not late: event time after (greatest event time of rows landed strictly earlier) - 1 hour.
WITH inst AS (
  SELECT landed_at, max(stream_timestamp) AS m FROM listens
  WHERE stream_timestamp IS NOT NULL GROUP BY landed_at),
th AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM inst)
SELECT l.* FROM listens l LEFT JOIN th USING (landed_at)
WHERE NOT (l.stream_timestamp IS NOT NULL AND th.mb IS NOT NULL
           AND l.stream_timestamp <= th.mb - INTERVAL 1 HOUR)
