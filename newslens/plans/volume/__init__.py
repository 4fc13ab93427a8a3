"""Queries on article volume by time and location."""
