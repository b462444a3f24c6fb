-- 5-second candles, all symbols together, open/close ordered by (ts, seq).
WITH trades AS (
  SELECT DISTINCT seq, ts, price FROM ticks WHERE ts IS NOT NULL
), bucketed AS (
  SELECT *, to_timestamp(floor(epoch_us(ts) / 5000000.0) * 5) AS window_start FROM trades
)
SELECT window_start,
       window_start + INTERVAL 5 SECOND AS window_end,
       first(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS "open",
       last(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS "close",
       max(price) AS "max",
       min(price) AS "min"
FROM bucketed
GROUP BY window_start
