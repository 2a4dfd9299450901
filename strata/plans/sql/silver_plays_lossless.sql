-- Plays with only replayed copies dropped: per identical row (NULLs equal, landed_at aside)
-- the earliest-landed copy; device_type upper-cased afterwards.
SELECT stream_id, user_id, track_id, listen_duration, upper(replace(device_type, 'ß', 'SS')) AS device_type,
       stream_timestamp, landed_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY stream_id, user_id, track_id, listen_duration, device_type, stream_timestamp, _rescued_data
        ORDER BY landed_at) AS rn
      FROM listens)
WHERE rn = 1
