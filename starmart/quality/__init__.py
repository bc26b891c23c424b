"""Data quality audits, gates and reconciliation checks."""
