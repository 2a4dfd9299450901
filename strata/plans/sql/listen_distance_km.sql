-- listen_duration read as miles, in kilometres as a float.
SELECT stream_id, listen_duration, CAST(CAST(listen_duration AS DOUBLE) * 1.60934 AS FLOAT) AS distance_km
FROM listens
