"""Ingestion, search and analytics for seismic event catalogs on Spark."""
