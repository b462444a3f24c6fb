"""Writers: topics (Kafka or a Parquet archive), JSON lines, console, callbacks."""
