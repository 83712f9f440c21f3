"""Readers and writers of the landed and curated tables."""
