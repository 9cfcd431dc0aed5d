"""Schemas and readers for the feeds, input tables and raw layer."""
