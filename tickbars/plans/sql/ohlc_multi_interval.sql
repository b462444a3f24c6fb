-- Per-symbol candles at 1 minute, 1 hour and 1 day, each computed from the trades.
WITH trades AS (
  SELECT DISTINCT seq, ts, currency, price FROM ticks WHERE ts IS NOT NULL
), sizes(interval, secs) AS (
  VALUES ('1 minute', 60), ('1 hour', 3600), ('1 day', 86400)
), bucketed AS (
  SELECT s.interval, s.secs, t.*,
         to_timestamp(floor(epoch_us(t.ts) / (s.secs * 1000000.0)) * s.secs) AS window_start
  FROM trades t CROSS JOIN sizes s
)
SELECT interval,
       currency,
       window_start,
       window_start + to_seconds(any_value(secs)) AS window_end,
       first(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS "open",
       last(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS "close",
       max(price) AS "max",
       min(price) AS "min"
FROM bucketed
GROUP BY interval, currency, window_start
