"""Readers and writers for the raw sources and the built marts."""
