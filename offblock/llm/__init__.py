"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization."""
