"""Readers and writers: the event export, configuration tables, ingest, snapshots."""
