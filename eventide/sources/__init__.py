"""Readers for the stored tables and for file listings."""
