-- Each gold play with its current user, track, artist and day.
SELECT p.stream_id, p.listen_duration, u.user_id, u.user_name, t.track_id, t.track_name, a.artist_id, a.artist_name,
       d.date_key, d.day
FROM ({plays_latest}) p
LEFT JOIN ({users_history}) u ON u.user_id = p.user_id AND u.valid_to IS NULL
LEFT JOIN ({tracks_history}) t ON t.track_id = p.track_id AND t.valid_to IS NULL
LEFT JOIN ({artists_history}) a ON a.artist_id = t.artist_id AND a.valid_to IS NULL
LEFT JOIN ({dates_history}) d
  ON d.date_key = CAST(strftime(p.stream_timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AND d.valid_to IS NULL
