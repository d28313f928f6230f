"""Read-only data quality checks and audits for feeds, imports and stored tables."""
