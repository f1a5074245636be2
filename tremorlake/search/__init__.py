"""Ranked text search: analysis, corpus statistics, scoring and the stored index."""
