"""Data sources and sinks: declared schemas, date-partitioned tables, CSV, SQL databases and model endpoints."""
