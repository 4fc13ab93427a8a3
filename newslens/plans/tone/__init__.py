"""Sentiment queries for English-language articles."""
