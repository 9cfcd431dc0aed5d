"""The eleven star schema tables and the conformed dimensions shared between feeds."""
