"""Preparing text for language-model training: filtering, deduplication, privacy and tokenisation."""
