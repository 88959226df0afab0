"""Operators that turn a corpus of documents, conversations and embeddings into training data."""
