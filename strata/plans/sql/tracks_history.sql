-- Gold track history (type 2) from the cleaned track feed.
WITH tstaged AS (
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
  FROM tversions)
SELECT * FROM tracks_history
