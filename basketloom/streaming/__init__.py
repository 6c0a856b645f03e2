"""Streaming jobs that incrementally update tables from landing folders of Parquet files.

Each run processes the available data and stops. State is kept in tables partitioned by day and bucket rather than in
the state store, so no watermark is needed, late data is never dropped, and memory does not grow with history.
"""
