"""Readers and writers: stored tables, CSV drops, JSON insert logs, Avro backups and sinks."""
