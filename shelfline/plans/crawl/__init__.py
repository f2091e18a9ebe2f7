"""Crawl monitoring: requests, delivered data and health checks."""
