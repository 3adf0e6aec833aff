"""Readers and writers: declared-schema table scans, CSV layouts, stored results."""
