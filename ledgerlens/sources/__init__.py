"""Readers, cleaners and writers for the raw exports and feeds."""
