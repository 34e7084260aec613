"""Readers: declared-schema table scans and parsers for landed raw formats."""
