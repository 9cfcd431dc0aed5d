"""Data-quality reports on polls, raw files and feed records."""
