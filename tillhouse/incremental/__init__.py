"""Incremental updates to stored tables from change feeds, without a full rebuild."""
