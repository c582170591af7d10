"""Text extraction from crawled pages: main-content extraction, WARC records and their derivatives."""
