"""Structured Streaming versions of the ingest jobs.

Every stream keeps its offsets in a checkpoint folder, and its sink writes each
micro-batch to its own folder in overwrite mode. A batch that is replayed after a
failure replaces its own earlier output, so a restart neither loses nor duplicates
rows; the table is the union of the batch folders.
"""
