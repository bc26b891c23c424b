"""Data sources and storage: source tables, raw files, stored tables and scratch space."""
