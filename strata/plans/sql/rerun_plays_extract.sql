-- Run 1 lands plays after the stored cursor; run 2 lands nothing and keeps run 1's cursor.
WITH c AS (SELECT timezone('UTC', CAST(cdc AS TIMESTAMP)) AS t FROM cdc_cursors WHERE source_table = 'listens'),
r1 AS (SELECT count(*) AS n, max(stream_timestamp) AS m FROM listens, c WHERE stream_timestamp > c.t)
SELECT 1 AS run, n AS rows_landed, CASE WHEN n > 0 THEN greatest(m, c.t) ELSE c.t END AS cursor_after FROM r1, c
UNION ALL
SELECT 2 AS run, 0 AS rows_landed, CASE WHEN n > 0 THEN greatest(m, c.t) ELSE c.t END AS cursor_after FROM r1, c
