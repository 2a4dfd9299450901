-- Each gold play LEFT joined to the user and track versions valid at play time.
WITH staged AS (
  SELECT user_id, upper(replace(user_name, 'ß', 'SS')) AS user_name, country, plan, updated_at, landed_at
  FROM user_changes
  WHERE coalesce(user_id IS NOT NULL, false) AND updated_at IS NOT NULL),
survivors AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY user_id, updated_at
      ORDER BY landed_at DESC NULLS LAST, user_name DESC NULLS LAST, country DESC NULLS LAST,
               plan DESC NULLS LAST) AS rn
    FROM staged) WHERE rn = 1),
flagged AS (
  SELECT *, CASE WHEN lag(updated_at) OVER w IS NULL
                   OR lag(user_name) OVER w IS DISTINCT FROM user_name
                   OR lag(country) OVER w IS DISTINCT FROM country
                   OR lag(plan) OVER w IS DISTINCT FROM plan THEN 1 ELSE 0 END AS opens
  FROM survivors WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)),
versioned AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY updated_at ROWS UNBOUNDED PRECEDING) AS v
  FROM flagged),
versions AS (
  SELECT user_id, first(user_name ORDER BY updated_at) AS user_name, first(country ORDER BY updated_at) AS country,
         first(plan ORDER BY updated_at) AS plan, max(updated_at) AS updated_at, min(updated_at) AS valid_from
  FROM versioned GROUP BY user_id, v),
users_history AS (
  SELECT user_id, user_name, country, plan, updated_at, valid_from,
         lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
  FROM versions),
tstaged AS (
  SELECT track_id, replace(track_name, '-', ' ') AS track_name, upper(replace(album_name, 'ß', 'SS')) AS album_name,
         artist_id, duration_sec, explicit,
         CASE WHEN duration_sec < 150 THEN 'low' WHEN duration_sec < 300 THEN 'medium' ELSE 'high' END AS durationFlag,
         updated_at, landed_at
  FROM track_changes WHERE track_id IS NOT NULL AND updated_at IS NOT NULL),
tsurvivors AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY track_id, updated_at
      ORDER BY landed_at DESC NULLS LAST, track_name DESC NULLS LAST, album_name DESC NULLS LAST,
               artist_id DESC NULLS LAST, duration_sec DESC NULLS LAST, explicit DESC NULLS LAST,
               durationFlag DESC NULLS LAST) AS rn
    FROM tstaged) WHERE rn = 1),
tflagged AS (
  SELECT *, CASE WHEN lag(updated_at) OVER w IS NULL
                   OR lag(track_name) OVER w IS DISTINCT FROM track_name
                   OR lag(album_name) OVER w IS DISTINCT FROM album_name
                   OR lag(artist_id) OVER w IS DISTINCT FROM artist_id
                   OR lag(duration_sec) OVER w IS DISTINCT FROM duration_sec
                   OR lag(explicit) OVER w IS DISTINCT FROM explicit
                   OR lag(durationFlag) OVER w IS DISTINCT FROM durationFlag THEN 1 ELSE 0 END AS opens
  FROM tsurvivors WINDOW w AS (PARTITION BY track_id ORDER BY updated_at)),
tversioned AS (
  SELECT *, sum(opens) OVER (PARTITION BY track_id ORDER BY updated_at ROWS UNBOUNDED PRECEDING) AS v
  FROM tflagged),
tversions AS (
  SELECT track_id, first(track_name ORDER BY updated_at) AS track_name, first(album_name ORDER BY updated_at) AS album_name,
         first(artist_id ORDER BY updated_at) AS artist_id, first(duration_sec ORDER BY updated_at) AS duration_sec,
         first(explicit ORDER BY updated_at) AS explicit, first(durationFlag ORDER BY updated_at) AS durationFlag,
         max(updated_at) AS updated_at, min(updated_at) AS valid_from
  FROM tversioned GROUP BY track_id, v),
tracks_history AS (
  SELECT track_id, track_name, album_name, artist_id, duration_sec, explicit, durationFlag, updated_at, valid_from,
         lead(valid_from) OVER (PARTITION BY track_id ORDER BY valid_from) AS valid_to
  FROM tversions),
plays AS (
  SELECT stream_id, user_id, track_id, listen_duration, device_type, stream_timestamp
  FROM (SELECT stream_id, user_id, track_id, listen_duration, upper(replace(device_type, 'ß', 'SS')) AS device_type,
               stream_timestamp, row_number() OVER (
                 PARTITION BY stream_id
                 ORDER BY stream_timestamp DESC, landed_at DESC NULLS LAST, user_id DESC NULLS LAST,
                          track_id DESC NULLS LAST, listen_duration DESC NULLS LAST,
                          upper(replace(device_type, 'ß', 'SS')) DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
        FROM listens WHERE stream_id IS NOT NULL AND stream_timestamp IS NOT NULL)
  WHERE rn = 1)
SELECT f.stream_id, f.listen_duration, u.user_id, u.user_name, t.track_id, t.track_name
FROM plays f
LEFT JOIN users_history u ON f.user_id = u.user_id AND u.valid_from <= f.stream_timestamp
     AND (u.valid_to IS NULL OR f.stream_timestamp < u.valid_to)
LEFT JOIN tracks_history t ON f.track_id = t.track_id AND t.valid_from <= f.stream_timestamp
     AND (t.valid_to IS NULL OR f.stream_timestamp < t.valid_to)
