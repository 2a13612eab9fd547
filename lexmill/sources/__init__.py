"""Readers for the input tables and their raw file formats, and parsers for their records."""
