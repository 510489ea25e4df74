"""Warehouse write operations: schema setup, loads, the end-to-end ETL pipeline and maintenance."""
