"""Approximate aggregates with bounded error, using mergeable sketches to avoid costly sorts."""
