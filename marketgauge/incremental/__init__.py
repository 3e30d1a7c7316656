"""Incremental table updates that write only changed data."""
