"""Queries on feed responses and entries."""
