"""Data quality validation for the index: pinned checks, event audits and reconciliation with a second index."""
