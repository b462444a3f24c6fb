-- One row per trade.
SELECT DISTINCT seq, ts, currency, price, volume FROM ticks
