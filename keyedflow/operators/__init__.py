"""Keyed event-stream operators as ``DataFrame -> DataFrame`` functions."""
