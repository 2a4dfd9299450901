-- Silver tracks rebuilt in batch: the latest change per track wins.
WITH prepared AS (
  SELECT track_id, replace(track_name, '-', ' ') AS track_name, album_name, artist_id, duration_sec,
         explicit, updated_at, landed_at, _rescued_data,
         CASE WHEN duration_sec < 150 THEN 'low' WHEN duration_sec < 300 THEN 'medium' ELSE 'high' END AS durationFlag
  FROM track_changes)
SELECT track_id, track_name, upper(replace(album_name, 'ß', 'SS')) AS album_name, artist_id, duration_sec,
       explicit, updated_at, landed_at, durationFlag
FROM (SELECT *, row_number() OVER (
        PARTITION BY track_id
        ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, track_name DESC NULLS LAST,
                 album_name DESC NULLS LAST, artist_id DESC NULLS LAST, duration_sec DESC NULLS LAST,
                 explicit DESC NULLS LAST, _rescued_data DESC NULLS LAST, durationFlag DESC NULLS LAST) AS rn
      FROM prepared)
WHERE rn = 1
