"""Streaming jobs: staging, de-duplication, poll-slot aggregates, latest
quotes, reply decoding and ingestion, each checkpointed and exactly-once."""
