-- Latest record per (topic, partition, key), deleted keys removed.
WITH latest AS (
  SELECT DISTINCT r.* FROM topic_records r
  JOIN (SELECT topic, partition, key, max("offset") AS "offset" FROM topic_records
        WHERE key IS NOT NULL GROUP BY topic, partition, key) m
    ON r.topic = m.topic AND r.partition = m.partition AND r.key = m.key AND r."offset" = m."offset"
)
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM latest WHERE value IS NOT NULL
