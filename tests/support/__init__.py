"""Shared test utilities: row builders, generated tables and comparison helpers."""
