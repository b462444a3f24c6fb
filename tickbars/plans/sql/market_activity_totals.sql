-- Trades, volume and value by kind, venue and day, with all subtotals.
WITH trades AS (
  SELECT DISTINCT seq, ts, currency, price, volume FROM ticks
  WHERE ts IS NOT NULL AND currency IS NOT NULL AND price > 0
)
SELECT grouping(kind) = 1 AS all_kinds, kind, grouping(venue) = 1 AS all_venues, venue,
       grouping(day) = 1 AS all_days, day, count(*) AS trades, sum(volume) AS volume, sum(price * volume) AS value
FROM (SELECT *, ts::TIMESTAMP::DATE AS day FROM trades LEFT JOIN instruments ON symbol = currency)
GROUP BY CUBE (kind, venue, day)
