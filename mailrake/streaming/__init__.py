"""Incremental ingestion of landed dump files with Structured Streaming."""
