-- Each trade with its epoch-aligned 5-second window.
WITH trades AS (SELECT DISTINCT seq, ts FROM ticks WHERE ts IS NOT NULL)
SELECT seq, ts,
       to_timestamp(floor(epoch_us(ts) / 5000000.0) * 5) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 5000000.0) * 5) + INTERVAL 5 SECOND AS window_end
FROM trades
