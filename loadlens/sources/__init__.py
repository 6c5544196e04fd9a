"""Readers for landed tables, and readers and writers for raw files."""
