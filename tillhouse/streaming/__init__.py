"""Structured Streaming jobs. Late data is never dropped, and restarts cause no data loss or duplicates."""
