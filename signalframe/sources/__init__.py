"""Readers and writers for tables and raw files."""
