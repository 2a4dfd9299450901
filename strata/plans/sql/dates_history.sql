-- Gold date history (type 2, sequenced by date); a later-landed correction wins per (date_key, date).
WITH staged AS (
  SELECT date_key, date, upper(replace(day, 'ß', 'SS')) AS day, day_of_month, month, year, is_weekend,
         is_holiday, landed_at
  FROM calendar_days WHERE date_key IS NOT NULL AND date IS NOT NULL),
survivors AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY date_key, date
      ORDER BY landed_at DESC NULLS LAST, day DESC NULLS LAST, day_of_month DESC NULLS LAST,
               month DESC NULLS LAST, year DESC NULLS LAST, is_weekend DESC NULLS LAST,
               is_holiday DESC NULLS LAST) AS rn
    FROM staged) WHERE rn = 1),
flagged AS (
  SELECT *, CASE WHEN lag(date) OVER w IS NULL
                   OR lag(day) OVER w IS DISTINCT FROM day
                   OR lag(day_of_month) OVER w IS DISTINCT FROM day_of_month
                   OR lag(month) OVER w IS DISTINCT FROM month
                   OR lag(year) OVER w IS DISTINCT FROM year
                   OR lag(is_weekend) OVER w IS DISTINCT FROM is_weekend
                   OR lag(is_holiday) OVER w IS DISTINCT FROM is_holiday THEN 1 ELSE 0 END AS opens
  FROM survivors WINDOW w AS (PARTITION BY date_key ORDER BY date)),
versioned AS (
  SELECT *, sum(opens) OVER (PARTITION BY date_key ORDER BY date ROWS UNBOUNDED PRECEDING) AS v FROM flagged),
versions AS (
  SELECT date_key, max(date) AS date, first(day ORDER BY date) AS day, first(day_of_month ORDER BY date) AS day_of_month,
         first(month ORDER BY date) AS month, first(year ORDER BY date) AS year,
         first(is_weekend ORDER BY date) AS is_weekend, first(is_holiday ORDER BY date) AS is_holiday,
         min(date) AS valid_from
  FROM versioned GROUP BY date_key, v)
SELECT date_key, date, day, day_of_month, month, year, is_weekend, is_holiday, valid_from,
       lead(valid_from) OVER (PARTITION BY date_key ORDER BY valid_from) AS valid_to
FROM versions
