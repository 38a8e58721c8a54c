"""Structured Streaming versions of the crawl-health and page jobs."""
