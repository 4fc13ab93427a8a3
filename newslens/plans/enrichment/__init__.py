"""Queries that detect language, score sentiment and populate the enriched table."""
