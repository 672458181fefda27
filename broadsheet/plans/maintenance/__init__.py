"""Incremental updates of stored tables."""
