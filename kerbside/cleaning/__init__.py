"""The typed, deduplicated layer of each feed, shared by the star schema and all reports."""
