-- Silver plays LEFT joined to silver users and silver tracks (one row per key each).
WITH sp AS (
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
SELECT stream_id, user_id, track_id, listen_duration, upper(replace(device_type, 'ß', 'SS')) AS device_type,
       stream_timestamp, landed_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY stream_id
        ORDER BY landed_at ASC, user_id DESC NULLS LAST, track_id DESC NULLS LAST,
                 listen_duration DESC NULLS LAST, device_type DESC NULLS LAST,
                 stream_timestamp DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
      FROM on_time)
WHERE rn = 1
),
su AS (
WITH inst AS (
  SELECT landed_at, max(updated_at) AS m FROM user_changes
  WHERE updated_at IS NOT NULL GROUP BY landed_at),
th AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM inst),
on_time AS (
  SELECT u.* FROM user_changes u LEFT JOIN th USING (landed_at)
  WHERE NOT (u.updated_at IS NOT NULL AND th.mb IS NOT NULL AND u.updated_at <= th.mb - INTERVAL 1 HOUR))
SELECT user_id, upper(replace(user_name, 'ß', 'SS')) AS user_name, country, plan, updated_at, landed_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY landed_at ASC, user_name DESC NULLS LAST, country DESC NULLS LAST, plan DESC NULLS LAST,
                 updated_at DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
      FROM on_time)
WHERE rn = 1
),
st AS (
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
)
SELECT sp.stream_id, sp.listen_duration, su.user_id, su.user_name, st.track_id, st.track_name
FROM sp LEFT JOIN su ON sp.user_id = su.user_id LEFT JOIN st ON sp.track_id = st.track_id
