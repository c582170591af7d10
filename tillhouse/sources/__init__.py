"""Readers and writers for input directories, CSV files, stored tables, the catalog and relational databases."""
