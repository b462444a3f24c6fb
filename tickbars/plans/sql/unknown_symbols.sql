-- Traded symbols that are not listed instruments.
SELECT currency, count(DISTINCT seq) AS trades, min(ts) AS first_ts, max(ts) AS last_ts
FROM ticks
WHERE currency IS NOT NULL AND currency NOT IN (SELECT symbol FROM instruments)
GROUP BY currency
