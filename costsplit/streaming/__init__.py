"""Structured Streaming versions of ingestion, daily usage, allocation and alerts."""
