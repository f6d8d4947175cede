"""Readers and writers for the source formats of reports and code lists."""
