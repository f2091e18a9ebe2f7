"""Incremental batch loads that keep stored tables up to date and resume after an interruption."""
