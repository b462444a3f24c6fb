-- 5-second candles per symbol with the least trade time of each window.
WITH trades AS (
  SELECT DISTINCT seq, ts, currency, price FROM ticks WHERE ts IS NOT NULL
), bucketed AS (
  SELECT *, to_timestamp(floor(epoch_us(ts) / 5000000.0) * 5) AS window_start FROM trades
)
SELECT currency,
       window_start,
       window_start + INTERVAL 5 SECOND AS window_end,
       first(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS "open",
       last(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS "close",
       max(price) AS "max",
       min(price) AS "min",
       min(ts) AS open_time
FROM bucketed
GROUP BY currency, window_start
