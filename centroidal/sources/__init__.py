"""Readers, parsers and writers for tables and files."""
