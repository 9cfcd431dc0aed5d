"""Batch jobs that write data: landing, warehouse loads, archives and history tables."""
