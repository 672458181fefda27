"""Model training, tuning and deployment."""
