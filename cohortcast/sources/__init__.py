"""Readers and writers: declared-schema table scans, landed feeds, model banks, reports."""
