"""Queries that validate, repair and summarize the enriched table."""
