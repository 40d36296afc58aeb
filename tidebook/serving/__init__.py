"""Serving layer: predefined queries, read-only SQL, natural-language questions and dashboard tables."""
