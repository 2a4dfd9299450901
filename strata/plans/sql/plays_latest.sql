-- Gold plays (type 1): latest version of each play by stream_timestamp.
WITH plays AS (
  SELECT stream_id, user_id, track_id, listen_duration, device_type, stream_timestamp
  FROM (SELECT stream_id, user_id, track_id, listen_duration, upper(replace(device_type, 'ß', 'SS')) AS device_type,
               stream_timestamp, row_number() OVER (
                 PARTITION BY stream_id
                 ORDER BY stream_timestamp DESC, landed_at DESC NULLS LAST, user_id DESC NULLS LAST,
                          track_id DESC NULLS LAST, listen_duration DESC NULLS LAST,
                          upper(replace(device_type, 'ß', 'SS')) DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
        FROM listens WHERE stream_id IS NOT NULL AND stream_timestamp IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM plays
