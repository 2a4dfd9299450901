-- Silver tracks: duration flag and hyphens first, drop late rows, first landed row per track, upper album.
WITH prepared AS (
  SELECT track_id, replace(track_name, '-', ' ') AS track_name, album_name, artist_id, duration_sec,
         explicit, updated_at, landed_at, _rescued_data,
         CASE WHEN duration_sec < 150 THEN 'low' WHEN duration_sec < 300 THEN 'medium' ELSE 'high' END AS durationFlag
  FROM track_changes),
inst AS (
  SELECT landed_at, max(updated_at) AS m FROM prepared WHERE updated_at IS NOT NULL GROUP BY landed_at),
th AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM inst),
on_time AS (
  SELECT p.* FROM prepared p LEFT JOIN th USING (landed_at)
  WHERE NOT (p.updated_at IS NOT NULL AND th.mb IS NOT NULL AND p.updated_at <= th.mb - INTERVAL 1 HOUR))
SELECT track_id, track_name, upper(replace(album_name, 'ß', 'SS')) AS album_name, artist_id, duration_sec,
       explicit, updated_at, landed_at, durationFlag
FROM (SELECT *, row_number() OVER (
        PARTITION BY track_id
        ORDER BY landed_at ASC, track_name DESC NULLS LAST, album_name DESC NULLS LAST,
                 artist_id DESC NULLS LAST, duration_sec DESC NULLS LAST, explicit DESC NULLS LAST,
                 updated_at DESC NULLS LAST, _rescued_data DESC NULLS LAST, durationFlag DESC NULLS LAST) AS rn
      FROM on_time)
WHERE rn = 1
