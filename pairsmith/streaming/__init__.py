"""Incremental dedup, generation, reply ingestion and running counts."""
