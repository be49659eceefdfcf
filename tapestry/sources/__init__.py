"""Readers for landed tables and file listings, and writers for stored tables."""
