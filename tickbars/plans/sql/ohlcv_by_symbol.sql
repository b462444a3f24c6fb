-- One-minute per-symbol candles with volume and distinct trade count.
WITH trades AS (
  SELECT DISTINCT seq, ts, currency, price, volume FROM ticks WHERE ts IS NOT NULL
), bucketed AS (
  SELECT *, to_timestamp(floor(epoch_us(ts) / 60000000.0) * 60) AS window_start FROM trades
)
SELECT currency,
       window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       first(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS "open",
       last(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS "close",
       max(price) AS "max",
       min(price) AS "min",
       sum(volume) AS volume,
       count(*) AS trades
FROM bucketed
GROUP BY currency, window_start
