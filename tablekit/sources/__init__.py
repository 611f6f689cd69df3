"""Readers and writers for raw exports and stored tables."""
