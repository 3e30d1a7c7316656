"""Reports on the marts and scores, for dashboards, monitoring and recommendation rules."""
