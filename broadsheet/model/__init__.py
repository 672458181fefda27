"""The hybrid model: embeddings, scoring network, training and persistence."""
