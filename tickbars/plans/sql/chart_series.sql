-- Every minute of each symbol's trading day, with the last close carried forward.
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
)
SELECT currency, to_timestamp(minute * 60) AS minute, close, volume, trades,
       avg(close) OVER (PARTITION BY currency, day ORDER BY minute ROWS 19 PRECEDING) AS average_20
FROM filled
