"""Readers and writers for input tables, CSV exports and persisted job outputs."""
