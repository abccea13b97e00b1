"""Analytics for a live social-post feed on Spark: ingest, store fan-out and dashboard results."""
