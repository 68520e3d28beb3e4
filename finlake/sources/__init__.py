"""Readers and writers: input tables, drifting bronze folders, catalog tables."""
