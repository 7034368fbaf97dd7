"""Data quality: raw data validation, declarative column checks, freshness and reconciliation."""
