-- Close, change, volume and average price of each symbol and traded day.
WITH trades AS (
  SELECT DISTINCT seq, ts, currency, price, volume FROM ticks
  WHERE ts IS NOT NULL AND currency IS NOT NULL AND price > 0
), days AS (
  SELECT currency, ts::TIMESTAMP::DATE AS day, count(*) AS trades, arg_max(price, (ts, seq)) AS close,
         sum(volume) AS volume, sum(price * volume) AS value
  FROM trades GROUP BY ALL
), changes AS (
  SELECT *, lag(close) OVER (PARTITION BY currency ORDER BY day) AS previous_close FROM days
)
SELECT currency, day, kind, venue, trades, close, previous_close, close / previous_close - 1 AS change, volume,
       CASE WHEN volume <> 0 THEN value / volume END AS vwap
FROM changes LEFT JOIN instruments ON symbol = currency
