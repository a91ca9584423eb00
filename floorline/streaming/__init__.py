"""Structured Streaming ingestion of the work-log change feed."""
