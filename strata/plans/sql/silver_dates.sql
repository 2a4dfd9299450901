-- Silver dates: the date at 00:00 UTC is the event time; first landed row per date key; upper weekday.
WITH inst AS (
  SELECT landed_at, max(CAST(date AS TIMESTAMPTZ)) AS m FROM calendar_days GROUP BY landed_at),
th AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM inst),
on_time AS (
  SELECT c.* FROM calendar_days c LEFT JOIN th USING (landed_at)
  WHERE NOT (c.date IS NOT NULL AND th.mb IS NOT NULL AND CAST(c.date AS TIMESTAMPTZ) <= th.mb - INTERVAL 1 HOUR))
SELECT date_key, date, upper(replace(day, 'ß', 'SS')) AS day, day_of_month, month, year, is_weekend,
       is_holiday, landed_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY date_key
        ORDER BY landed_at ASC, date DESC NULLS LAST, day DESC NULLS LAST, day_of_month DESC NULLS LAST,
                 month DESC NULLS LAST, year DESC NULLS LAST, is_weekend DESC NULLS LAST,
                 is_holiday DESC NULLS LAST) AS rn
      FROM on_time)
WHERE rn = 1
