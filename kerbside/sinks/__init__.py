"""Idempotent writers that are safe to interrupt and never delete stored data."""
