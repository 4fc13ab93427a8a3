"""Batch jobs that write their results to caller-specified locations."""
