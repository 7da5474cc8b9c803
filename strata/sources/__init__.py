"""Readers for landed files and external systems."""
