-- Records per key and topic, with the key's share of the topic's records.
WITH records AS (
  SELECT DISTINCT topic, partition, "offset", key FROM topic_records
), per_key AS (
  SELECT topic, key, count(*) AS records, count(DISTINCT partition) AS partitions FROM records GROUP BY topic, key
)
SELECT topic, key, CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text, records, partitions,
       records / sum(records) OVER (PARTITION BY topic) AS share
FROM per_key
