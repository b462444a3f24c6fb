-- Frames that are JSON objects with a data array.
SELECT DISTINCT frame_id, received_at, value FROM feed_frames
WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT' AND json_type(value::JSON, '$.data') = 'ARRAY'
