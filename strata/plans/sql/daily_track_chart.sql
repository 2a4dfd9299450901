-- The 100 most played tracks of each UTC day.
WITH counted AS (
  SELECT CAST(stream_timestamp AS DATE) AS day, track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM ({plays_latest}) WHERE track_id IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, listeners DESC, track_id) AS position FROM counted)
SELECT p.day, p.position, p.track_id, t.track_name, p.plays, p.listeners
FROM placed p
LEFT JOIN ({tracks_history}) t ON t.track_id = p.track_id AND t.valid_to IS NULL
WHERE p.position <= 100
