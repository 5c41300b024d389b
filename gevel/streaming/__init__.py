"""The crawler, scraper, writer and monitors as Structured Streaming jobs."""
