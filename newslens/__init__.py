"""News monitoring on Spark: from polled feed responses to live counts, reports and trends."""

__version__ = "0.1.0"
