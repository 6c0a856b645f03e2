"""Data-quality checks for the marts and their source tables."""
