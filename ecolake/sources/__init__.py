"""Readers and writers: landed tables, delimited text, JSON, files, tables."""
