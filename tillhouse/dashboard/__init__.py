"""Sales dashboard queries, plus extracts and summaries for other reporting tools."""
