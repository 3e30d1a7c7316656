"""Data quality checks for the implicit assumptions of the core layer and marts."""
