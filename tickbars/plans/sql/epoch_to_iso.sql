-- Integer epoch-ms element times as UTC text.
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
)
SELECT frame_id, pos::INTEGER AS pos, (e->>'$.t')::BIGINT AS t,
       strftime(make_timestamp((e->>'$.t')::BIGINT * 1000), '%Y-%m-%dT%H:%M:%S') AS iso
FROM typed
WHERE e_type = 'OBJECT' AND t_type IN ('BIGINT', 'UBIGINT')
  AND t_num >= -62135596800000 AND t_num < 253402300800000
