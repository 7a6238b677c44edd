"""Readers, writers and file formats."""
