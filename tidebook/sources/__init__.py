"""Data sources and sinks: CSV releases, Parquet snapshots, stored tables and scratch space."""
