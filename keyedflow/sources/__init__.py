"""Readers: declared table schemas, the bus reader and record files."""
