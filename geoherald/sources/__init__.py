"""Readers and writers for tables, tile files, results and merged state."""
