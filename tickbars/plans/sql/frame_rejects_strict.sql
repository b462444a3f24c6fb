-- Frames strict normalisation rejects, with the first bad position.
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
                 WHEN p_type IS NULL THEN 'p absent'
                 WHEN s_type IS NULL THEN 's absent'
                 WHEN t_type IS NULL THEN 't absent'
                 WHEN v_type IS NULL THEN 'v absent'
              WHEN t_type = 'NULL' THEN 't null'
              WHEN t_type NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 't not a number'
              WHEN t_num < -62135596800000 OR t_num >= 253402300800000 THEN 't outside years 1-9999' END AS fault
  FROM typed
), cut AS (
  SELECT *, min(pos) FILTER (WHERE fault IS NOT NULL) OVER (PARTITION BY frame_id) AS first_bad FROM faults
), element_rejects AS (
  SELECT DISTINCT frame_id, first_bad AS pos, fault AS reason FROM cut WHERE pos = first_bad
), whole AS (
  SELECT frame_id, value, CASE WHEN doc IS NULL THEN 'frame is not valid JSON'
              WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.data') IS NOT NULL AND json_type(doc, '$.data') <> 'ARRAY' THEN 'data is not an array' END AS whole_reason FROM docs
)
SELECT w.frame_id, CASE WHEN w.whole_reason IS NULL THEN r.pos::INTEGER END AS pos,
       coalesce(w.whole_reason, r.reason) AS reason, w.value
FROM whole w LEFT JOIN element_rejects r ON w.frame_id = r.frame_id
WHERE w.whole_reason IS NOT NULL OR r.reason IS NOT NULL
