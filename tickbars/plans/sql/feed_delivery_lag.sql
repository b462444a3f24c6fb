-- Per symbol: frame arrival minus trade time, lenient trades.
WITH frames AS (
  SELECT DISTINCT frame_id, received_at, value FROM feed_frames
), docs AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM frames
), arrays AS (
  SELECT *, CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.data') = 'ARRAY'
                 THEN json_extract(doc, '$.data[*]') END AS elems
  FROM docs
), elements AS (
  SELECT frame_id, received_at, generate_subscripts(elems, 1) - 1 AS pos, unnest(elems) AS e
  FROM arrays WHERE elems IS NOT NULL
), typed AS (
  SELECT *, json_type(e) AS e_type, json_type(e, '$.p') AS p_type, json_type(e, '$.s') AS s_type,
         json_type(e, '$.t') AS t_type, json_type(e, '$.v') AS v_type, TRY_CAST(e->>'$.t' AS DOUBLE) AS t_num
  FROM elements
), faults AS (
  SELECT *,
         CASE WHEN e_type <> 'OBJECT' THEN 'element not an object'
                 WHEN t_type IS NULL THEN NULL
              WHEN t_type = 'NULL' THEN 't null'
              WHEN t_type NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 't not a number'
              WHEN t_num < -62135596800000 OR t_num >= 253402300800000 THEN 't outside years 1-9999' END AS fault
  FROM typed
), cut AS (
  SELECT *, min(pos) FILTER (WHERE fault IS NOT NULL) OVER (PARTITION BY frame_id) AS first_bad FROM faults
), trades AS (
  SELECT frame_id, received_at, pos, CASE WHEN p_type IS NULL THEN 0.0 WHEN p_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN (e->>'$.p')::DOUBLE END AS price, CASE WHEN s_type IS NULL THEN '' WHEN s_type = 'NULL' THEN NULL WHEN s_type = 'VARCHAR' THEN e->>'$.s' ELSE json_extract(e, '$.s')::VARCHAR END AS currency,
         CASE WHEN t_type IS NULL THEN 0 ELSE floor(t_num)::BIGINT END AS t_ms, CASE WHEN v_type IS NULL THEN 0.0 WHEN v_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN (e->>'$.v')::DOUBLE END AS volume
  FROM cut
  WHERE pos < coalesce(first_bad, 9223372036854775807)
), wire AS (
  SELECT *, strftime(make_timestamp(t_ms * 1000), '%Y-%m-%dT%H:%M:%S') AS ts FROM trades
)
SELECT currency, count(*) AS trades,
       count(*) FILTER (WHERE epoch_ms(received_at) - t_ms > 10000) AS late_trades,
       min(epoch_ms(received_at) - t_ms) AS min_lag_ms, max(epoch_ms(received_at) - t_ms) AS max_lag_ms,
       avg(epoch_ms(received_at) - t_ms) AS avg_lag_ms
FROM wire GROUP BY currency
