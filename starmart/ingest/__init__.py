"""Ingestion of uploaded files: file selection, decoding and header resolution."""
