"""End-to-end pipelines: the warehouse and the refresh that loads, builds and validates it."""
