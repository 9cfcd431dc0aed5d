"""Spark jobs that load polled public-transport feeds into a star schema and run analytics on it."""

__version__ = "0.1.0"
