"""The catalogue, indexes, read sets and TF-IDF vectors."""
