-- Gold artist history (type 2) with upper-cased country.
WITH astaged AS (
  SELECT artist_id, artist_name, upper(replace(country, 'ß', 'SS')) AS country, genre, updated_at, landed_at
  FROM artist_changes WHERE artist_id IS NOT NULL AND updated_at IS NOT NULL),
asurvivors AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY artist_id, updated_at
      ORDER BY landed_at DESC NULLS LAST, artist_name DESC NULLS LAST, country DESC NULLS LAST,
               genre DESC NULLS LAST) AS rn
    FROM astaged) WHERE rn = 1),
aflagged AS (
  SELECT *, CASE WHEN lag(updated_at) OVER w IS NULL
                   OR lag(artist_name) OVER w IS DISTINCT FROM artist_name
                   OR lag(country) OVER w IS DISTINCT FROM country
                   OR lag(genre) OVER w IS DISTINCT FROM genre THEN 1 ELSE 0 END AS opens
  FROM asurvivors WINDOW w AS (PARTITION BY artist_id ORDER BY updated_at)),
aversioned AS (
  SELECT *, sum(opens) OVER (PARTITION BY artist_id ORDER BY updated_at ROWS UNBOUNDED PRECEDING) AS v
  FROM aflagged),
aversions AS (
  SELECT artist_id, first(artist_name ORDER BY updated_at) AS artist_name, first(country ORDER BY updated_at) AS country,
         first(genre ORDER BY updated_at) AS genre, max(updated_at) AS updated_at, min(updated_at) AS valid_from
  FROM aversioned GROUP BY artist_id, v),
artists_history AS (
  SELECT artist_id, artist_name, country, genre, updated_at, valid_from,
         lead(valid_from) OVER (PARTITION BY artist_id ORDER BY valid_from) AS valid_to
  FROM aversions)
SELECT * FROM artists_history
