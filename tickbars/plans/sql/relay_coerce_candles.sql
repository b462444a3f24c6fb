-- 5-second per-symbol candles from the relay topic with quoted numbers coerced.
WITH records AS (
  SELECT DISTINCT topic, partition, "offset", value FROM topic_records WHERE topic = 'trades_relay'
), texts AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS text FROM records
), docs AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text::JSON) = 'OBJECT' THEN text::JSON END AS j FROM texts
), decoded AS (
  SELECT *,
         CASE WHEN json_type(j, '$.ts') = 'VARCHAR'
              THEN to_timestamp(epoch(try_strptime(j->>'$.ts', '%Y-%m-%dT%H:%M:%S'))) END AS ts,
         CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN (j->>'$.price')::DOUBLE
              WHEN json_type(j, '$.price') = 'VARCHAR'
                   AND regexp_full_match(j->>'$.price', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN (j->>'$.price')::DOUBLE END AS price,
         CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN j->>'$.currency' END AS currency,
         CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN (j->>'$.volume')::DOUBLE
              WHEN json_type(j, '$.volume') = 'VARCHAR'
                   AND regexp_full_match(j->>'$.volume', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN (j->>'$.volume')::DOUBLE END AS volume
  FROM docs
)
SELECT currency,
       to_timestamp(floor(epoch_us(ts) / 5000000.0) * 5) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 5000000.0) * 5) + INTERVAL 5 SECOND AS window_end,
       first(price ORDER BY ts, partition, "offset") FILTER (WHERE price IS NOT NULL) AS "open",
       last(price ORDER BY ts, partition, "offset") FILTER (WHERE price IS NOT NULL) AS "close",
       max(price) AS "max",
       min(price) AS "min"
FROM decoded
WHERE ts IS NOT NULL
GROUP BY currency, window_start
