"""Training-data preparation over tables of documents and embeddings."""
