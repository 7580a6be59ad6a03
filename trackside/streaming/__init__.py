"""Structured Streaming versions of the reports and continuous landing ingestion."""
