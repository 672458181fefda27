"""Monitoring of health, traffic, latency and training run metrics."""
