"""Popularity, recency and engagement signals."""
