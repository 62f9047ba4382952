"""Readers and writers for landed feeds, dimensions and exported lookups."""
