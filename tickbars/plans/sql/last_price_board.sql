-- Last trade of each live symbol in the compacted latest-trade topic.
WITH latest AS (
  SELECT partition, key, arg_max_null(value, "offset") AS value, max("offset") AS "offset",
         arg_max_null(timestamp, "offset") AS timestamp
  FROM topic_records
  WHERE topic = 'last_trade' AND key IS NOT NULL
  GROUP BY partition, key
), live AS (
  SELECT * FROM latest WHERE value IS NOT NULL
), texts AS (
  SELECT *, try(decode(value)) AS text FROM live
), docs AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text::JSON) = 'OBJECT' THEN text::JSON END AS j FROM texts
)
SELECT partition, decode(key) AS symbol, "offset", timestamp,
       CASE WHEN json_type(j, '$.ts') = 'VARCHAR'
            THEN to_timestamp(epoch(try_strptime(j->>'$.ts', '%Y-%m-%dT%H:%M:%S')))
            WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
            THEN to_timestamp((j->>'$.ts')::BIGINT) END AS ts,
       CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN (j->>'$.price')::DOUBLE END AS price,
       CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN (j->>'$.volume')::DOUBLE END AS volume
FROM docs
