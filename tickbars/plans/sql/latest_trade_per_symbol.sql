-- Per symbol, the priced trade with the greatest (ts, seq).
SELECT currency,
       arg_max_null(seq, (ts, seq)) AS seq,
       max(ts) AS ts,
       arg_max_null(price, (ts, seq)) AS price,
       arg_max_null(volume, (ts, seq)) AS volume
FROM ticks
WHERE currency IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
GROUP BY currency
