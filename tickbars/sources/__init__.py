"""Readers: archived tables, Parquet folders as streams, and Kafka topics."""
