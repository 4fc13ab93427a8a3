"""Queries on syndicated headlines and story clusters."""
