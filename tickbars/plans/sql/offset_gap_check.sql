-- Per topic partition: offset range, records, missing offsets, repeated rows.
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS duplicates
FROM topic_records
GROUP BY topic, partition
