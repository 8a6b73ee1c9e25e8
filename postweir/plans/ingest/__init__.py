"""Ingestion from the search service: capture, load, flatten, stage and store."""
