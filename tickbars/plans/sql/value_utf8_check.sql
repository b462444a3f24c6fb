-- Each record's value as UTF-8 text, flagged when not valid UTF-8.
WITH records AS (
  SELECT DISTINCT topic, partition, "offset", value FROM topic_records
)
SELECT topic, partition, "offset",
       CASE WHEN value IS NOT NULL THEN try(decode(value)) IS NOT NULL END AS valid,
       try(decode(value)) AS text
FROM records
