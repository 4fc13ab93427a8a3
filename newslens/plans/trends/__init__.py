"""Queries on themes, topics and trending terms."""
