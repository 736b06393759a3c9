"""Readers and writers for CSV exports, Parquet snapshots, the versioned warehouse and scratch space."""
