"""Structured Streaming ingestion of sample rows."""
