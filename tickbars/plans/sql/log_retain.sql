-- Records published within two days before 2025-03-15T00:00:00Z.
SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType FROM topic_records
WHERE timestamp >= to_timestamp(epoch(TIMESTAMP '2025-03-15 00:00:00')) - INTERVAL 172800000 MILLISECOND
