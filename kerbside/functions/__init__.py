"""Column expressions for parsing timestamps, JSON and integers, and for hashing rows."""
