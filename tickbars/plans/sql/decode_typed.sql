-- Every record decoded as a typed wire trade (double numbers).
WITH records AS (
  SELECT DISTINCT topic, partition, "offset", value FROM topic_records
), texts AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS text FROM records
), docs AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text::JSON) = 'OBJECT' THEN text::JSON END AS j FROM texts
), decoded AS (
  SELECT *,
         CASE WHEN json_type(j, '$.ts') = 'VARCHAR'
              THEN to_timestamp(epoch(try_strptime(j->>'$.ts', '%Y-%m-%dT%H:%M:%S')))
              WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
              THEN to_timestamp((j->>'$.ts')::BIGINT) END AS ts,
         CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN (j->>'$.price')::DOUBLE END AS price,
         CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN j->>'$.currency' END AS currency,
         CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN (j->>'$.volume')::DOUBLE END AS volume
  FROM docs
)
SELECT topic, partition, "offset", ts, price, currency, volume FROM decoded
