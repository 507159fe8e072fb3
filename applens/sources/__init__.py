"""Readers of the landed tables, CSV snapshot files and exported mail."""
