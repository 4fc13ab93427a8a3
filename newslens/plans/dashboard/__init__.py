"""Queries for dashboard panels and live counts."""
