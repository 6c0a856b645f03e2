"""Supplier reporting: the monthly sales extract, its per-supplier export, and data quality checks."""
