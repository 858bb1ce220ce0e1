"""Batch entry points that write results, notices and tables, and are safe to rerun."""
