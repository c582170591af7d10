"""Validate the shop's CSV exports and ingest them into raw tables."""
