"""Structured Streaming jobs that incrementally update tables as new Parquet files arrive."""
