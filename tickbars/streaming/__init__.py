"""Structured Streaming jobs: candles, relay, ingest, de-duplication, compaction."""
