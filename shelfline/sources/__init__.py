"""Readers for input tables, raw HTML pages, legacy CSV exports and schemaless JSON records."""
