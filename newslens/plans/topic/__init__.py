"""Queries on topic messages."""
