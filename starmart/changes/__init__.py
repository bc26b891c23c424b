"""Incremental updates to stored tables from corrections, new sales and new lookup snapshots."""
