"""Multi-step plans: staging, incremental loads, ingestion and publishing."""
