"""Ranked recommendations and API responses from the deployed model."""
