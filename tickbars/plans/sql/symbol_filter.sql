-- Trades of subscribed instruments, exact symbol match.
SELECT DISTINCT t.seq, t.ts, t.currency, t.price, t.volume
FROM ticks t
WHERE t.currency IN (SELECT symbol FROM instruments WHERE subscribed)
