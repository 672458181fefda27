"""Preparation of processed tables and visits from raw CSV files."""
