"""Incremental ingestion into date-partitioned fact tables, and auditing of the landed files."""
