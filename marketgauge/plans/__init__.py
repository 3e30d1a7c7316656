"""The main pipeline: raw tables to core tables, views, sales marts and the three score tables."""
