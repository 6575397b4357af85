"""Structured Streaming jobs: ingestion, stateful stream jobs and
incremental topic loading."""
