-- Silver artists: drop late rows, first landed row per artist, upper-case the country.
WITH inst AS (
  SELECT landed_at, max(updated_at) AS m FROM artist_changes
  WHERE updated_at IS NOT NULL GROUP BY landed_at),
th AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM inst),
on_time AS (
  SELECT a.* FROM artist_changes a LEFT JOIN th USING (landed_at)
  WHERE NOT (a.updated_at IS NOT NULL AND th.mb IS NOT NULL AND a.updated_at <= th.mb - INTERVAL 1 HOUR))
SELECT artist_id, artist_name, upper(replace(country, 'ß', 'SS')) AS country, genre, updated_at, landed_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY artist_id
        ORDER BY landed_at ASC, artist_name DESC NULLS LAST, country DESC NULLS LAST, genre DESC NULLS LAST,
                 updated_at DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
      FROM on_time)
WHERE rn = 1
