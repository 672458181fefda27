"""Evaluation of scores and recommendations against subsequent page views."""
