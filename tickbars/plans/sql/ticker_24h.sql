-- For each full hour, the trades of the 24 hours before it.
WITH trades AS (
  SELECT DISTINCT seq, ts, currency, price, volume FROM ticks
  WHERE ts IS NOT NULL AND currency IS NOT NULL AND price > 0
), hours AS (
  SELECT *, unnest(range(epoch_ms(ts) // 3600000 + 1, epoch_ms(ts) // 3600000 + 25)) AS hour FROM trades
)
SELECT currency, to_timestamp(hour * 3600) AS as_of, arg_min(price, (ts, seq)) AS "open", arg_max(price, (ts, seq)) AS "last",
       arg_max(price, (ts, seq)) - arg_min(price, (ts, seq)) AS change, max(price) AS "max", min(price) AS "min",
       count(*) AS trades, sum(volume) AS volume
FROM hours GROUP BY currency, hour
