"""Readers of the input tables and raw files, the JSON loaders and the table store."""
