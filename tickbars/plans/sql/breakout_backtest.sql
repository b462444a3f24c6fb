-- A breakout rule over 20 one-minute closes, day by day, beside holding all day.
WITH trades AS (
  SELECT DISTINCT seq, ts, currency, price, volume FROM ticks
  WHERE ts IS NOT NULL AND currency IS NOT NULL AND price > 0
), traded AS (
  SELECT currency, epoch_ms(ts) // 60000 AS minute, arg_max(price, (ts, seq)) AS close,
         coalesce(sum(volume), 0) AS volume, count(*) AS trades
  FROM trades GROUP BY ALL
), days AS (
  SELECT currency, minute // 1440 AS day, unnest(range(min(minute), max(minute) + 1)) AS minute
  FROM traded GROUP BY currency, day
), filled AS (
  SELECT d.currency, d.day, d.minute, coalesce(t.trades, 0) AS trades, coalesce(t.volume, 0) AS volume,
         last_value(t.close IGNORE NULLS) OVER (PARTITION BY d.currency, d.day ORDER BY d.minute) AS close
  FROM days d LEFT JOIN traded t ON t.currency = d.currency AND t.minute = d.minute
), signals AS (
  SELECT *, CASE WHEN count(*) OVER w = 20 AND close > max(close) OVER w THEN 1
                 WHEN count(*) OVER w = 20 AND close < min(close) OVER w THEN 0 END AS signal
  FROM filled WINDOW w AS (PARTITION BY currency, day ORDER BY minute ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
), held AS (
  SELECT *, coalesce(last_value(signal IGNORE NULLS) OVER (PARTITION BY currency, day ORDER BY minute), 0) AS held FROM signals
), steps AS (
  SELECT *, coalesce(lag(held) OVER d, 0) AS was_held, close / lag(close) OVER d AS growth
  FROM held WINDOW d AS (PARTITION BY currency, day ORDER BY minute)
)
SELECT currency, DATE '1970-01-01' + day::INTEGER AS day, count(*) AS minutes,
       count(*) FILTER (held = 1 AND was_held = 0) AS buys,
       coalesce(product(growth) FILTER (was_held = 1), 1) AS rule_growth,
       arg_max(close, minute) / arg_min(close, minute) AS hold_growth
FROM steps GROUP BY currency, steps.day
