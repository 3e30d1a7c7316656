"""Readers for raw tables, and storage for output and intermediate tables."""
