"""Readers and writers for input tables, page archives, reports and stored histories."""
