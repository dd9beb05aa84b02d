"""Readers and writers for input tables, saved API pages, NDJSON batches, CSV sheets and the table store."""
