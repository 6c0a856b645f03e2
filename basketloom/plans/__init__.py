"""Batch jobs, one package per domain. Each has a `queries` module that runs it on a data directory."""
