-- On-time plays, first landed per (stream_id, stream_timestamp); ties to the greatest other columns.
WITH inst AS (
  SELECT landed_at, max(stream_timestamp) AS m FROM listens
  WHERE stream_timestamp IS NOT NULL GROUP BY landed_at),
th AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM inst),
on_time AS (
  SELECT l.* FROM listens l LEFT JOIN th USING (landed_at)
  WHERE NOT (l.stream_timestamp IS NOT NULL AND th.mb IS NOT NULL
             AND l.stream_timestamp <= th.mb - INTERVAL 1 HOUR))
SELECT stream_id, user_id, track_id, listen_duration, device_type, stream_timestamp, landed_at, _rescued_data
FROM (SELECT *, row_number() OVER (
        PARTITION BY stream_id, stream_timestamp
        ORDER BY landed_at ASC, user_id DESC NULLS LAST, track_id DESC NULLS LAST,
                 listen_duration DESC NULLS LAST, device_type DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
      FROM on_time)
WHERE rn = 1
