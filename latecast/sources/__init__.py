"""Data I/O: table schemas, raw CSV files, persisted tables and shared scratch storage."""
