"""Readers for input tables and writers for output and intermediate tables."""
