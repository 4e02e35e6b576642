"""Readers and writers: stored tables, hub messages, container files, JSON sinks."""
